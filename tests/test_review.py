"""Stored reports and edges with odd values, worked out by hand."""
from quillspark.plans import review


def test_alert_levels_with_null_nan_and_repeated_scores(spark):
    nan = float("nan")
    rows = [("a", 1, "num0", "psi_1_4", 0.3), ("a", 1, "num0", "psi_1_2", 0.1), ("a", 1, "num0", "psi_1_2", 0.05), ("a", 1, "num0", "psi_1_3", nan),
            ("a", 1, "num1", "psi_1_2", nan), ("a", 1, "num1", "psi_1_3", None), ("a", 1, "num2", "psi_1_2", 0.0999), ("A", 1, "num2", "psi_1_2", 0.25)]
    reports = spark.createDataFrame([*rows, rows[0]], "source string, ds bigint, feature_index string, psi_between string, psi_score double")
    assert {tuple(r) for r in review.alert_history(reports).collect()} == {
        ("a", 1, "num0", 0.3, "alert", "psi_1_2", "psi_1_4"), ("a", 1, "num1", None, None, None, None),
        ("a", 1, "num2", 0.0999, "stable", None, None), ("A", 1, "num2", 0.25, "alert", "psi_1_2", "psi_1_2"),
    }


def test_moved_edges_count_positions_at_32_bits(spark):
    stored = [("same", [0.1, 2.0]), ("same", [0.1, 2.0]), ("two", [1.0, 2.0]), ("two", [1.0, 3.0]), ("short", [1.0]), ("null", None),
              ("gap", [None, 5.0]), ("old", [7.0, None]), ("empty", [])]
    fresh = [("same", [0.1, 2.0]), ("two", [1.0, 2.0]), ("short", [1.0, 1.0, 2.0]), ("null", [1.0]), ("gap", [4.0, 5.0]), ("new", [3.0]), ("none", [])]
    found = review.moved_edges(
        spark.createDataFrame(stored, "feature_index string, quantiles array<float>"), spark.createDataFrame(fresh, "feature_index string, quantiles array<double>")
    )
    got = {(r.feature_index, r.moved): (r.stored, r.fresh) for r in found.collect()}
    assert got == {
        ("two", 1): ([1.0, 3.0], [1.0, 2.0]), ("short", 2): ([1.0], [1.0, 1.0, 2.0]), ("null", 1): (None, [1.0]),
        ("gap", 1): ([None, 5.0], [4.0, 5.0]), ("old", 1): ([7.0, None], None), ("new", 1): (None, [3.0]),
    }
