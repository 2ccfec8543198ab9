"""Streams over tables that are folders of several files."""

from datetime import datetime

import pytest

from quillspark.sources.tables import SCHEMAS
from quillspark.streaming import corpus_stream, drift_stream, enrich_stream


def _store(spark, root, name, rows, files=3, by=()):
    spark.createDataFrame(rows, SCHEMAS[name]).repartition(files).write.partitionBy(*by).parquet(f"{root}/{name}.parquet")


def test_corpus_stream_reads_a_folder_of_files(spark, tmp_path):
    _store(spark, tmp_path, "text_corpus", [(i, 0, "a " * 15, "train") for i in range(8)])
    _store(spark, tmp_path, "token_vocab", [("a", 7)], 1)
    blocks = corpus_stream.corpus_stream_pack(spark, str(tmp_path)).orderBy("block_no").collect()
    assert [b["input_ids"] for b in blocks] == [([1] + [7] * 15) * 2] * 4


@pytest.mark.parametrize("by", [(), ("ds",)])
def test_drift_stream_reads_a_folder_of_files(spark, tmp_path, by):
    loaded = datetime(2024, 3, 1)
    rows = [(u, str(u), ds, "app", loaded) for ds, users in ((202401, 40), (202402, 20)) for u in range(users)]
    _store(spark, tmp_path, "feature_snapshots", rows, by=by)
    _store(spark, tmp_path, "quantile_edges", [("num0", [10.0 * k for k in range(1, 10)], 202401, "app")], 1)
    report = drift_stream.drift_stream(spark, str(tmp_path), 202401, "app").collect()
    assert [(r["feature_index"], r["psi_between"]) for r in report] == [("num0", "psi_202401_202402")]


@pytest.mark.parametrize("by", [(), ("ds",)])
def test_enrich_stream_reads_a_folder_of_files(spark, tmp_path, by):
    # Prompts and replies are made up for the test.
    reply = '{"choices": [{"message": {"content": "yes"}}]}'
    _store(spark, tmp_path, "prompt_inputs", [(i, f"question {i}", 202401) for i in range(6)], by=by)
    _store(spark, tmp_path, "chat_call_log", [(i, 1, 200, reply, datetime(2024, 1, 1)) for i in range(6)])
    answers = enrich_stream.llm_enrich_stream(spark, str(tmp_path)).collect()
    assert sorted((r["prompt_id"], r["response"], r["status"]) for r in answers) == [(i, "yes", "ok") for i in range(6)]
