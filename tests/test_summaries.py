"""Deciles from merged summaries against sorted values, whatever the order of deliveries."""

import random

from quillspark.operators import summaries as U
from quillspark.plans import quantiles
from quillspark.sources.tables import read_table
from tests.test_corpus_chat_jobs import _slot_value


def assert_edges_fit(values, n, edges):
    """Each edge is one of the values, and one of its ranks is close to k tenths."""
    ordered = sorted(v for v in values if v is not None)
    assert n == len(ordered) and len(edges) == (9 if ordered else 0) and list(edges) == sorted(edges)
    for k, edge in enumerate(edges, start=1):
        ranks = [r for r, v in enumerate(ordered, start=1) if v == edge]
        assert ranks and ranks[0] - (0.0001 * n + 1) <= k * n / 10 <= ranks[-1] + 0.0001 * n + 1


def deliver(spark, path, parts):
    for name, rows in parts:
        U.add_delivery(spark.createDataFrame(rows, "features string, ds bigint, source string"), path, name)
    edges, left_out = U.pooled_edges(U.read_summaries(spark, path))
    return {(r.source, r.feature_index): (r.n, r.edges) for r in edges.collect()}, {r.source for r in left_out.collect()}


def test_late_and_repeated_deliveries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(U, "SKETCH_SIZE", 20_000)
    rng = random.Random(1)
    rows = [(f"{rng.randint(-99, 9999)}_{rng.choice(['', 'abc', '7.9'])}_x", rng.choice([202401, 202402]), rng.choice(["a", "A"])) for _ in range(3000)]
    odd = [(None, 202401, "a"), (None, 202401, "none"), ("1_2", 202401, "mixed"), ("1", 202402, "mixed")]
    parts = [("one", rows[:2000] + odd), ("two", rows[2000:2001]), ("three", rows[2001:])]
    got, left_out = deliver(spark, str(tmp_path / "a"), [*parts, parts[1], parts[0]])
    assert left_out == {"none", "mixed"} and got.keys() == {(s, f"num{i}") for s in "aA" for i in range(3)}
    for source in "aA":
        slots = [r[0].split("_") for r in rows if r[2] == source]
        assert_edges_fit([int(s[0]) for s in slots], *got[source, "num0"])
        assert_edges_fit([7 if s[1] == "7.9" else None for s in slots], *got[source, "num1"])
        assert got[source, "num2"] == (0, [])
    again, _ = deliver(spark, str(tmp_path / "b"), parts[::-1])
    assert again == got


def test_job_over_the_table(spark, sf):
    got = {(r.source, r.feature_index): r for r in quantiles.pooled_quantile_job(spark, sf).collect()}
    rows = read_table(spark, sf, "feature_snapshots").where("ds between 202401 and 202406").select("source", "features").collect()
    widths = {}
    for r in rows:
        widths.setdefault(r.source, set()).update({len(r.features.split("_"))} if r.features is not None else ())
    assert {s for s, _ in got} == {s for s, w in widths.items() if len(w) == 1}
    for source, feature in list(got)[::7]:
        slots = [r.features.split("_")[int(feature[3:])] for r in rows if r.source == source and r.features is not None]
        assert_edges_fit([_slot_value(s) for s in slots], got[source, feature].n, got[source, feature].edges)
