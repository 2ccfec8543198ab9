"""Corpus packing, chat retries, restartable jobs and streaming on rows built here or the tables."""

import os

import pytest
from pyspark.sql import functions as F

from quillspark.operators import corpus as C
from quillspark.plans import drift, quantiles
from quillspark.streaming import drift_stream


def test_packing_concatenates_lines_and_drops_the_remainder(spark):
    vocab = spark.createDataFrame([("a", 10), ("b", 11), ("c", 12)], "token string, token_id int")
    lines = spark.createDataFrame(
        [(1, 0, 0, "a b"), (1, 1, 1, "c"), (2, 0, 2, "zz\ta"), (3, 0, 3, "")],
        "doc_id bigint, line_no int, position bigint, text string",
    )
    encoded = C.encode_lines(lines, vocab, ["position"])
    blocks = C.pack_blocks(encoded, block_len=4).orderBy("block_no").collect()
    assert [b["input_ids"] for b in blocks] == [[1, 10, 11, 1], [12, 1, 0, 10]]
    assert all(b["attention_mask"] == [1, 1, 1, 1] for b in blocks)
    short = C.pack_blocks(encoded.where("position = 3"), block_len=4)
    assert short.count() == 0


def test_tokenize_keeps_blank_lines_and_unknown_tokens(spark):
    vocab = spark.createDataFrame([("Hi", 5)], "token string, token_id int")
    lines = spark.createDataFrame([(1, 0, "Hi  hi\r"), (1, 1, "   ")], "doc_id bigint, line_no int, text string")
    got = {r["line_no"]: r["input_ids"] for r in C.tokenize_lines(lines, vocab).collect()}
    assert got == {0: [1, 5, 0], 1: [1]}


def test_blocks_do_not_depend_on_partitioning(spark, sf):
    from quillspark.plans.corpus import corpus_blocks
    from quillspark.sources.tables import read_table

    corpus = read_table(spark, sf, "text_corpus")
    vocab = read_table(spark, sf, "token_vocab")
    a = sorted(map(tuple, corpus_blocks(corpus, vocab).collect()))
    b = sorted(map(tuple, corpus_blocks(corpus.repartition(11, "line_no"), vocab).collect()))
    assert a == b and len(a) > 0


def _rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_psi_backfill_matches_single_jobs(spark, sf):
    rows = drift.psi_backfill(spark, sf, "pay", 202401, 202403)
    for base in (202401, 202403):
        single = drift.compute_psi(spark, sf, base, "pay")
        got = rows.where(F.col("ds") == base)
        assert _rounded(got) == _rounded(single)


def _deliver(df, folder, prefix):
    """Write `df` and move every part file into `folder` as `<prefix>_<i>.parquet`, as an arrival."""
    staging = folder / f"_{prefix}"
    df.write.parquet(str(staging))
    for i, part in enumerate(sorted(staging.glob("*.parquet"))):
        os.rename(part, folder / f"{prefix}_{i}.parquet")


def _slot_value(slot):
    import re

    s = slot.strip(" ") if slot is not None else None
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", s):
        return None
    d = float(s)
    return int(d) if -2147483649 < d < 2147483648 else None


def _brute_edges(values, bins=10):
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    return [float(vals[-(-k * n // bins) - 1]) for k in range(1, bins)] if n else []
