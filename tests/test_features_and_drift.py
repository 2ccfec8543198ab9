"""Packed-feature parsing, width checks, edges, binning and PSI on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from quillspark.functions.packed import slot_values
from quillspark.operators import drift as D
from quillspark.operators.features import FeatureWidthError, check_single_width, long_features
from quillspark.operators.quantiles import approx_edges, exact_edges


def test_slots_truncate_and_null_junk(spark):
    df = spark.createDataFrame(
        [("7_1.9_-1.9__abc_1e3_ 7_+4_3._._１２_99999999999_1,000_NaN",)], "features string"
    )
    got = df.select(slot_values(F.col("features"), 15).alias("v")).first()["v"]
    assert got == [7, 1, -1, None, None, 1000, 7, 4, 3, None, None, None, None, None, None]


def test_null_features_give_null_values(spark):
    df = spark.createDataFrame([(None, 202401)], "features string, ds bigint")
    rows = long_features(df, 3).collect()
    assert [r["value"] for r in rows] == [None, None, None]
    assert [r["feature"] for r in rows] == ["num0", "num1", "num2"]


def test_width_check_fails_on_two_widths_and_on_none(spark):
    two = spark.createDataFrame([("1_2",), ("1_2_3",)], "features string")
    with pytest.raises(FeatureWidthError):
        check_single_width(two)
    none = spark.createDataFrame([(None,)], "features string")
    with pytest.raises(FeatureWidthError):
        check_single_width(none)
    assert check_single_width(spark.createDataFrame([("1_2",), ("3_",)], "features string")) == 2


def test_exact_edges_rank_rule(spark):
    rows = [("f", v) for v in range(1, 11)] + [("g", None)] + [("h", 5)] * 3 + [("h", 1)]
    df = spark.createDataFrame(rows, "feature string, value int")
    got = {r["feature"]: r["edges"] for r in exact_edges(df, ["feature"]).collect()}
    assert got["f"] == [float(x) for x in range(1, 10)]
    assert got["g"] == []
    # n = 4: ranks ceil(k*4/10) = 1,1,2,2,2,3,3,4,4 -> 1,1,5,5,5,5,5,5,5
    assert got["h"] == [1.0, 1.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0]


def _brute_edges(values, bins=10):
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    return [float(vals[-(-k * n // bins) - 1]) for k in range(1, bins)] if n else []


def test_exact_edges_match_brute_force_ranks(spark):
    import random

    rnd = random.Random(7)
    groups = {
        "wide": [rnd.uniform(-1e9, 1e9) for _ in range(3000)],
        "ints": [float(rnd.randint(-50, 50)) for _ in range(2000)] + [None] * 40,
        "hot": [0.0] * 1500 + [rnd.choice([1e-6, 2.0**40, -3.5]) for _ in range(500)],
        "tiny": [rnd.uniform(0, 1e-300) for _ in range(700)],
        "one": [42.0],
        "nulls": [None, None],
        "pow2": [2.0**k for k in range(-60, 60)] + [-(2.0**k) for k in range(-60, 60)],
    }
    rows = [(name, v) for name, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "feature string, value double").repartition(5)
    got = {r["feature"]: r["edges"] for r in exact_edges(df, ["feature"]).collect()}
    assert set(got) == set(groups)
    for name, vals in groups.items():
        assert got[name] == _brute_edges(vals), name


def test_approx_edges_within_rank_bound(spark):
    values = [(i * 7919) % 1000 for i in range(3000)]
    df = spark.createDataFrame([("f", v) for v in values], "feature string, value int")
    edges = approx_edges(df, ["feature"]).first()["edges"]
    s = sorted(values)
    n = len(s)
    for k, e in enumerate(edges, start=1):
        lo = s.index(e) + 1
        hi = n - s[::-1].index(e)
        target = k * n / 10
        assert lo - (1e-4 * n + 1) <= target <= hi + (1e-4 * n + 1)
    assert edges == sorted(edges)


@pytest.mark.parametrize(
    "value,bins,expected",
    [(0, [1.0, 3.0, 3.0, 5.0], "bin_0"), (1, [1.0, 3.0, 3.0, 5.0], "bin_1"), (3, [1.0, 3.0, 3.0, 5.0], "bin_3"),
     (5, [1.0, 3.0, 3.0, 5.0], "bin_4"), (None, [1.0, 3.0, 3.0, 5.0], "Missing"), (4, [], "bin_0"), (4, None, "Missing")],
)
def test_assign_bin(spark, value, bins, expected):
    df = spark.createDataFrame([(value, bins)], "value int, bins array<double>")
    assert df.select(D.assign_bin(F.col("value"), F.col("bins"))).first()[0] == expected


def _psi(spark, base_rows, comp_rows, edges):
    rows = [("f", 1, v) for v in base_rows] + [("f", 2, v) for v in comp_rows]
    long = spark.createDataFrame(rows, "feature string, ds bigint, value int")
    e = spark.createDataFrame([("f", edges)], "feature string, bins array<double>")
    out = D.psi_report(long, e, 1, [2, 3]).collect()
    return {r["psi_between"]: r["psi_score"] for r in out}


def test_psi_values(spark):
    got = _psi(spark, [0, 10], [0, 10, 10, 10], [5.0])
    assert math.isclose(got["psi_1_2"], 0.274653, abs_tol=1e-6)
    assert got["psi_1_3"] is None  # a comparison month without rows
    got = _psi(spark, [0, 10], [10, 10], [5.0])
    assert math.isclose(got["psi_1_2"], 0.346574, abs_tol=1e-6)


def test_psi_against_itself_is_zero_and_no_edges_is_zero(spark):
    got = _psi(spark, [1, 2, 3, 9], [1, 2, 3, 9], [2.0, 5.0])
    assert got["psi_1_2"] == 0.0
    rows = [("f", 1, 1), ("f", 2, 5), ("f", 2, None)]
    long = spark.createDataFrame(rows, "feature string, ds bigint, value int")
    no_edges = spark.createDataFrame([], "feature string, bins array<double>")
    out = D.psi_report(long, no_edges, 1, [2]).first()
    assert out["psi_score"] == 0.0


def test_shares_sum_to_one_and_independent_of_partitioning(spark):
    rows = [("f", 1 + i % 2, (i * 37) % 50 if i % 9 else None) for i in range(400)]
    long = spark.createDataFrame(rows, "feature string, ds bigint, value int")
    edges = spark.createDataFrame([("f", [10.0, 20.0, 20.0, 40.0])], "feature string, bins array<double>")
    shares = D.bin_shares(D.bin_counts(long, edges))
    for r in shares.groupBy("feature", "ds").agg(F.sum("ratio").alias("s")).collect():
        assert abs(r["s"] - 1) < 1e-9
    a = sorted(D.psi_report(long, edges, 1, [2]).collect())
    b = sorted(D.psi_report(long.repartition(7), edges, 1, [2]).collect())
    assert a == b and a[0]["psi_score"] >= 0


def test_counts_at_width_equal_counting_long_rows(spark):
    from quillspark.operators.features import counts_at_width, slot_value_counts

    rows = [
        (1, "a", "1_2_3"), (1, "a", "1_2_3"), (1, "a", "4__x"), (1, "a", "7_8"), (1, "a", None),
        (1, "a", "1_2_3_9_9"), (1, "a", ""), (2, "a", "5_5_5"), (2, "b", "1e3_ 7_1,000"), (2, "b", None),
    ]
    df = spark.createDataFrame(rows, "ds int, source string, features string").repartition(3)
    widths = spark.createDataFrame([(1, "a", 3), (1, "a", 4), (2, "a", 2), (2, "b", 3)], "ds int, source string, width int")
    got = counts_at_width(slot_value_counts(df), widths)
    long = long_features(df.join(widths, ["ds", "source"]), "width", keep=("ds", "source", "width"))
    want = long.groupBy("ds", "source", "width", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    def key(r):
        return tuple((v is None, v) for v in r)

    a = sorted((tuple(r) for r in got.select("ds", "source", "width", "feature", "value", "n").collect()), key=key)
    b = sorted((tuple(r) for r in want.select("ds", "source", "width", "feature", "value", "n").collect()), key=key)
    assert a == b
