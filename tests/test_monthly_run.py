"""The monthly run on catalog tables: what it adds, what it leaves alone, and what a second run does."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from quillspark.plans import drift, monthly, quantiles
from quillspark.sources.catalog import create_partitioned_table, replace_partitions

MONTH = 202501


def contents(spark, table):
    return sorted(map(str, spark.table(table).collect()))


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, tables_dir):
    """Catalog tables before the run, as rows, and after it."""
    names = monthly.create_drift_tables(spark, tables_dir, f"monthly_{uuid.uuid4().hex[:8]}")
    before = {t: spark.createDataFrame(spark.table(t).collect(), spark.table(t).schema).cache() for t in (names.edges, names.reports)}
    return names, before, monthly.run_month(spark, names, MONTH)


def test_rows_equal_the_single_drift_reports(spark, tables_dir, loaded):
    _names, _before, run = loaded
    got = {(r.source, r.ds): {} for r in run.rows.select("source", "ds").distinct().collect()}
    for r in run.rows.collect():
        assert r.psi_between == f"psi_{r.ds}_{MONTH}" and r.feature_index not in got[r.source, r.ds]
        got[r.source, r.ds][r.feature_index] = r.psi_score
    assert {s for s, _ds in got} == {"app", "pay", "web", "geo", "mscore"}
    for source, base in sorted(got)[::13]:
        single = drift.compute_psi(spark, tables_dir, base, source, ds_start=MONTH, ds_len=0)
        want = {r.feature_index: r.psi_score for r in single.collect()}
        assert got[source, base].keys() == want.keys()
        assert all(got[source, base][f] == (None if v is None else pytest.approx(v)) for f, v in want.items())


def test_only_the_edges_of_the_month_are_replaced(spark, tables_dir, loaded):
    names, before, run = loaded
    edges = spark.table(names.edges)
    old = F.col("ds") != MONTH
    assert sorted(map(str, edges.where(old).collect())) == sorted(map(str, before[names.edges].where(old).collect()))
    want = quantiles.compute_month_edges(spark.table(names.snapshots), MONTH, "web")
    got = edges.where((F.col("ds") == MONTH) & (F.col("source_name") == "web")).select("feature_index", "quantiles")
    assert sorted(got.collect()) == sorted(want.collect())
    stored = {r.source_name for r in edges.where(~old).select("source_name").distinct().collect()}
    assert stored == {"app", "pay", "web", "geo", "mscore"} - {s for s, ds in run.failures if ds == MONTH}


def test_other_report_rows_stay_and_a_second_run_changes_nothing(spark, loaded):
    names, before, run = loaded
    other = ~F.col("psi_between").endswith(f"_{MONTH}")
    reports = spark.table(names.reports)
    assert sorted(map(str, reports.where(other).collect())) == sorted(map(str, before[names.reports].where(other).collect()))
    state = contents(spark, names.edges), contents(spark, names.reports)
    again = monthly.run_month(spark, names, MONTH)
    assert again.failures == run.failures and again.rows.count() == run.rows.count()
    assert (contents(spark, names.edges), contents(spark, names.reports)) == state


def test_failures_are_reported_and_stop_nothing_else(spark):
    database = f"monthly_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    names = monthly.DriftTables(*[f"{database}.{t}" for t in ("snaps", "edges", "reports")])
    rows = [(1, "1_2", 202401, "A"), (1, "1_2", 202402, "A"), (1, "1", 202403, "A"), (2, "1_2", 202403, "A"), (1, "1_2", 202404, "A"),
            (1, "3_4", 202405, "A"), (2, "3", 202405, "A"), (1, "3", 202405, "a"), (1, None, 202405, "b"), (1, "7", 202405, "c d/e")]
    snaps = spark.createDataFrame(rows, "user_id bigint, features string, ds bigint, source string").withColumn("etl_time", F.lit(None).cast("timestamp_ntz"))
    create_partitioned_table(snaps, names.snapshots, ["ds", "source"])
    edges = [("num0", [0.0, 2.0], 202401, "A"), ("num0", [0.0], 202402, "A"), ("num0", [1.0], 202402, "A"),
             ("num0", [0.0], 202403, "A"), ("num0", [5.0], 202405, "A"), ("num0", [5.0], 202405, "b"), ("num0", [5.0], 202404, "z")]
    create_partitioned_table(spark.createDataFrame(edges, "feature_index string, quantiles array<double>, ds bigint, source_name string"), names.edges, ["ds", "source_name"])
    reports = [("num0", "psi_202401_202405", 9.0, 202401, "A"), ("num0", "psi_202401_202402", 8.0, 202401, "A"), ("num0", "psi_202402_202405", 7.0, 202402, "A")]
    create_partitioned_table(spark.createDataFrame(reports, "feature_index string, psi_between string, psi_score double, ds bigint, source string"), names.reports, ["ds", "source"])

    run = monthly.run_month(spark, names, 202405)
    # 202404 has rows of A but no edges of A, so it is no base month.
    assert set(run.failures) == {("A", 202402), ("A", 202403), ("A", 202405), ("b", 202405)}
    # num0 moved out of its only bin, num1 has no edges and a missing value in both months.
    assert {(r.feature_index, r.ds, r.psi_score) for r in run.rows.collect()} == {("num0", 202401, None), ("num1", 202401, 0.0)}
    stored = {(r.source_name, r.ds): r.quantiles for r in spark.table(names.edges).where("ds = 202405").collect()}
    assert stored == {("A", 202405): [5.0], ("b", 202405): [5.0], ("a", 202405): [3.0] * 9, ("c d/e", 202405): [7.0] * 9}
    left = {(r.psi_between, r.feature_index, r.psi_score) for r in spark.table(names.reports).collect()}
    assert left == {("psi_202401_202402", "num0", 8.0), ("psi_202402_202405", "num0", 7.0), ("psi_202401_202405", "num0", None), ("psi_202401_202405", "num1", 0.0)}


def test_replaced_partitions_leave_the_session_setting_as_it_was(spark):
    table = f"t_{uuid.uuid4().hex[:8]}"
    create_partitioned_table(spark.createDataFrame([(1, "x"), (2, "y")], "v int, part string"), table, ["part"])
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    replace_partitions(spark.createDataFrame([("y", 3)], "part string, v int"), table, ["part"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "x"), (3, "y")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
