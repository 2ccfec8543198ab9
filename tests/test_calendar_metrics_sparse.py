"""Calendar keys, ranking metrics and sparse samples on small rows built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quillspark.functions import dates
from quillspark.operators import sparse as S


def _one(spark, col, value, typ="string"):
    return spark.createDataFrame([(value,)], f"k {typ}").select(col(F.col("k"))).first()[0]


def test_dates(spark):
    assert _one(spark, lambda c: dates.shift_days(c, -1), "20240301") == "20240229"
    assert _one(spark, lambda c: dates.shift_months(c, -1), "20230131") == 202212
    assert _one(spark, lambda c: dates.shift_months(c, 1), "202312") == 202401
    assert _one(spark, lambda c: dates.shift_months(c, -13), 202401, "bigint") == 202212
    assert _one(spark, dates.month_end, "202402") == "20240229"
    assert _one(spark, dates.period_end, "20230215") == "20230228"
    assert _one(spark, dates.period_end, "202402") == "20240229"
    for k, want in [(3, "20221026"), (0, "20221030"), (7, "20221030"), (1, "20221031")]:
        assert _one(spark, lambda c: dates.last_weekday_of_month(c, k), "202210") == want
    assert dates.comparison_months(202502, 202304, 24) == [202503, 202504]
    assert dates.comparison_months(202504, 202304, 24) == []


def test_invalid_day_key_fails(spark):
    with pytest.raises(Exception):
        _one(spark, lambda c: dates.shift_days(c, 1), "2024131")


def test_kv_parsing_vocabulary_and_vectors(spark):
    rows = [(1, "a:1 a:2 b:0 c:0.00 x:5", "train", 1), (2, "", "train", 0), (3, None, "train", 0),
            (4, "f2:1 f10:1 junk a:b:c  :e", "train", 1), (4, "f2:1 f10:1 junk a:b:c  :e", "train", 1)]
    df = spark.createDataFrame(rows, "row_id bigint, libsvm_feature string, sample_set string, label int")
    pairs = {(r["row_id"], r["key"]): r["raw"] for r in S.parse_kv_features(df).collect()}
    assert pairs[(1, "a")] == "2" and (4, "") in pairs and len(pairs) == 7
    vocab = S.feature_vocabulary(S.parse_kv_features(df))
    order = [r["key"] for r in vocab.orderBy("idx").collect()]
    assert order == sorted(order) and order.index("f10") < order.index("f2")
    abc = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "key string, idx int")
    vec = {r["row_id"]: r for r in S.sparse_vectors(df, abc).collect()}
    assert vec[1]["size"] == 3 and vec[1]["indices"] == [0, 1] and vec[1]["values"] == [2.0, 1e-6]
    assert vec[2]["indices"] == [] and vec[3]["indices"] == [] and len(vec) == 4


def test_vectors_are_grouped_without_sorting_texts(spark):
    rows = [(1, "a:abc a:2 b:1"), (1, "a:abc a:2 b:1"), (2, "a:2 a:-0 z:1"), (None, "b:3"), (3, None)]
    df = spark.createDataFrame(rows, "row_id bigint, libsvm_feature string")
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "key string, idx int")
    vectors = S.sparse_vectors(df, vocab)
    assert "SortAggregate" not in vectors._jdf.queryExecution().executedPlan().toString()
    # Only the last repeat of a key counts, also where an earlier one is no number.
    want = {1: ([0, 1], [2.0, 1.0]), 2: ([], []), None: ([1], [3.0]), 3: ([], [])}
    for found in (vectors, S.sparse_vectors(df, vocab, strict=True)):
        assert {r["row_id"]: (r["indices"], r["values"]) for r in found.collect()} == want
    pairs = {r["row_id"]: [tuple(p) for p in r["pairs"]] for r in S.join_vocabulary(df, vocab).collect()}
    assert pairs == {1: [(0, "2"), (1, "1")], 2: [(0, "-0")], None: [(1, "3")], 3: []}


def test_vocabulary_is_numbered_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(S, "RANGE_KEYS", 10)
    df = spark.createDataFrame([(f"f{i}:1 f{i % 7}:2",) for i in range(60)], "libsvm_feature string")
    found = S.feature_vocabulary(S.kv_pairs(df, keep=())).orderBy("idx").collect()
    assert [(r["key"], r["idx"]) for r in found] == [(k, i) for i, k in enumerate(sorted(f"f{i}" for i in range(60)))]


def test_strict_values_fail_on_text_for_known_keys_only(spark):
    df = spark.createDataFrame([(1, "a:abc z:oops")], "row_id bigint, libsvm_feature string")
    only_z = spark.createDataFrame([("a", 0)], "key string, idx int")
    with pytest.raises(Exception):
        S.sparse_vectors(df, only_z, strict=True).collect()
    assert S.sparse_vectors(df, only_z, strict=False).first()["indices"] == []


def test_holdout_flag_is_about_ten_percent(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "row_id")
    share = ids.where(S.holdout_flag(F.col("row_id"), 42)).count() / 20000
    assert 0.08 < share < 0.12
