"""The stages from raw documents to packed sequences, each on what its predecessor kept."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quillspark.llm import benchmark_overlap, ngram_join


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """The smallest tables, with odd rows and made-up copies, boilerplate and leaked items."""
    source = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("tables"))
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    items.write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    long = docs.where("length(text) > 2000").orderBy("doc_id").first()
    leak = items.orderBy(F.desc(F.length("text"))).first().text
    line = "every page of the network has this line of the made-up licence"
    added = [(10_000, None, "en", "s", 0), (10_001, "", "en", "s", 0), (10_002, "12 34 -- 56", "en", "s", 11), (None, long.text, "en", "s", 1)]
    added += [(10_010 + k, f"{long.text} end{k}", long.lang, "copies", 1) for k in range(5)]
    added += [(10_020, leak, long.lang, "s", 1), (10_021, f"{long.text[::-1]}\n{leak}", long.lang, "s", 1)]
    found = docs.withColumn("text", F.when((F.col("doc_id") % 3 == 0) & (F.length("text") > 300), F.concat("text", F.lit(f"\n{line}"))).otherwise(F.col("text")))
    found = found.withColumn("source", F.concat(F.lit("site"), F.col("doc_id") % 40))
    found.unionByName(spark.createDataFrame(added, docs.schema)).withColumn("lang_pred", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    return folder, line


def test_stages_do_their_work(spark, tables):
    folder, line = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(docs)
    known, without_lines, single, clean, packed = kept
    assert all(tuple(d.columns) == corpus_pipeline.COLUMNS for d in kept[:-1])
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in kept]

    assert not ids[0] & {None, 10_000, 10_001, 10_002} and known.where("lang is null or lang = 'clash'").isEmpty()
    assert len(ids[0]) > 150
    assert ids[1] == ids[0] and known.where(F.contains("text", F.lit(line))).count() > 20
    assert without_lines.where(F.contains("text", F.lit(line))).isEmpty()
    assert len(ids[2] & set(range(10_010, 10_015))) == 0 and ids[2] < ids[1]
    assert ngram_join.similar_documents(single).where("component_id <> doc_id").isEmpty()
    assert 10_020 not in ids[3] and ids[3] <= ids[2]
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    hits = benchmark_overlap.mark_benchmark_words(clean, items)
    assert hits.where("doc_id = 10021 and n_hit > 0").isEmpty()
    texts = {r.doc_id for r in clean.where("length(trim(text)) > 0").collect()}
    assert texts <= ids[4] <= ids[3]
    assert clean.where("n_chars <> length(text)").isEmpty()
