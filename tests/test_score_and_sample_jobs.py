"""Drift of scores and sparse keys, samples from packed rows, gaps and model decay against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest

from quillspark.functions.dates import comparison_months
from quillspark.functions.packed import SLOT_NUMBER
from quillspark.operators.features import FeatureWidthError
from quillspark.plans import drift, model, review
from quillspark.session import scratch_path
from quillspark.sources.tables import read_table


def rows_of(spark, sf, name):
    return read_table(spark, sf, name).collect()


def deciles(values):
    ordered = sorted(v for v in values if v is not None)
    return [ordered[-(-k * len(ordered) // 10) - 1] for k in range(1, 10)] if ordered else []


def psi(base, other, edges):
    """PSI of two months' values, None when they share no bin."""
    shares = []
    for values in (base, other):
        bins = Counter("Missing" if v is None else sum(e <= v for e in edges) for v in values)
        shares.append({b: n / len(values) for b, n in bins.items()})
    common = shares[0].keys() & shares[1].keys()
    return sum((shares[0][b] - shares[1][b]) * math.log(shares[0][b] / shares[1][b]) for b in common) if common else None


def assert_scores(got, want):
    assert got.keys() == want.keys() and len(want) > 0
    for key, score in want.items():
        assert got[key] is None if score is None else got[key] == pytest.approx(score, abs=1e-9), key


def test_packed_scores_of_mixed_width_write_nothing(spark, tmp_path):
    folder = scratch_path(spark, "mixed")
    rows = spark.createDataFrame([(1, "0.1_0.2", 202401, "mscore"), (2, "0.1", 202401, "mscore")], "user_id bigint, features string, ds bigint, source string")
    rows.selectExpr("*", "cast(null as timestamp_ntz) as etl_time").write.parquet(f"{folder}/feature_snapshots.parquet")
    with pytest.raises(FeatureWidthError):
        drift.packed_score_drift_job(spark, folder, edges_path=str(tmp_path / "edges"), report_path=str(tmp_path / "report"))
    assert not list(tmp_path.iterdir())


def test_samples_from_packed_rows(spark, sf):
    rows = [r for r in rows_of(spark, sf, "feature_snapshots") if r.ds == 202501]
    widths, latest = defaultdict(set), defaultdict(dict)
    for r in rows:
        users = latest[r.user_id]
        if r.features is not None:
            widths[r.source].add(len(r.features.split("_")))
            users[r.source] = max(users.get(r.source, (r.etl_time, r.features)), (r.etl_time, r.features))
    want = {}
    for user, found in latest.items():
        slots = [(s, i, t.strip(" ")) for s in sorted(found) if len(widths[s]) == 1 for i, t in enumerate(found[s][1].split("_"))]
        want[user] = " ".join(f"{s}_num{i}:{t}" for s, i, t in slots if re.match(SLOT_NUMBER.replace(r"\z", r"\Z"), t))
    got = model.packed_samples_job(spark, sf).collect()
    assert {r.user_id: r.libsvm_feature for r in got} == want and len(got) == len(want)


def test_gaps_of_edges_and_reports(spark, sf):
    rows = rows_of(spark, sf, "feature_snapshots")
    widths = defaultdict(set)
    for r in rows:
        widths[r.source, r.ds].update({len(r.features.split("_"))} if r.features is not None else ())
    lists, reports = defaultdict(set), {(r.source, r.ds, r.feature_index, r.psi_between) for r in rows_of(spark, sf, "psi_reports")}
    for r in rows_of(spark, sf, "quantile_edges"):
        if r.quantiles is not None:
            lists[r.source_name, r.ds, r.feature_index].add(tuple(r.quantiles))
    want = {}
    for (source, ds), found in widths.items():
        names = [f"num{i}" for i in range(next(iter(found)))] if len(found) == 1 else None
        later = [m for m in comparison_months(ds) if (source, m) in widths]
        want[source, ds] = (None, None, None) if names is None else (
            len(names), sum(len(lists[source, ds, n]) != 1 for n in names),
            [m for m in later if any((source, ds, n, f"psi_{ds}_{m}") not in reports for n in names)],
        )
    got = {(r.source, r.ds): (r.width, r.bad_edges, r.missing_months) for r in review.drift_gap_report(spark, sf).collect()}
    assert got == want and any(w[2] == [] for w in want.values())
