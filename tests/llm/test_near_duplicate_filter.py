"""Pairs of long texts that the counts of their shingles can tell apart."""

import numpy as np

from quillspark.llm import ngram_join
from quillspark.llm.ngram_join import drop_distant, set_keys, similar_documents


def test_fine_counts_drop_unrelated_long_texts_and_keep_similar_ones(spark):
    rng = np.random.default_rng(5)
    words = [f"w{n}" for n in rng.integers(0, 10**9, 60_000)]
    texts = {
        0: words[:8000], 1: words[10_000:18_000],  # unrelated
        2: words[20_000:21_000], 3: words[20_000:21_100],  # similar, but counted in different numbers of ranges
        4: words[30_000:38_000], 5: words[30_300:38_300],
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    sets = set_keys(docs, 5).cache()
    sizes = {r["doc_id"]: len(r["fine_counts"]) for r in sets.collect()}
    assert sizes[2] < sizes[3]
    pairs = spark.createDataFrame([(1, 0), (3, 2), (5, 4)], "doc_id bigint, other bigint")
    kept = sorted(map(tuple, drop_distant(pairs, sets, "fine_counts", 80).collect()))
    assert kept == [(3, 2), (5, 4)]
    groups = {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4}


def test_pairs_of_a_shingle_stay_few_when_there_are_many_shingles(spark, monkeypatch):
    limits = []

    def links_of(df, entries, limit):
        limits.append(limit)
        return found(df, entries, limit)

    found = ngram_join.links_of
    monkeypatch.setattr(ngram_join, "links_of", links_of)
    monkeypatch.setattr(ngram_join, "FREQUENT_SHINGLES", 20)
    # 40 unrelated texts and their near copies, then 12 copies of one text with another last word each.
    texts = [" ".join(f"t{i % 40}w{k}" for k in range(60)) + f" e{i}" for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = {i: i % 40 for i in range(80)}
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()} == expected
    more = spark.createDataFrame([(100 + i, " ".join(f"v{k}" for k in range(300)) + f" e{i}") for i in range(12)], docs.schema)
    expected |= {100 + i: 100 for i in range(12)}
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs.union(more)).collect()} == expected
    # No shingle is in many texts at first; then more are in 12 of them than tasks are told of.
    assert limits == [ngram_join.FREQUENT_DOCS, 12]
