"""Restarted backfills and edge cases whose answers are worked out by hand."""

from pyspark.sql import functions as F
from quillspark.plans import drift, quantiles
from quillspark.session import scratch_path


def test_sources_share_a_backfill_path(spark, sf):
    path = scratch_path(spark, "shared_report")
    first = drift.psi_backfill(spark, sf, "app", 202401, 202402, report_path=path).count()
    second = drift.psi_backfill(spark, sf, "pay", 202401, 202402, report_path=path).count()
    assert first == drift.psi_backfill(spark, sf, "app", 202401, 202402).count() > 0
    assert second == drift.psi_backfill(spark, sf, "pay", 202401, 202402).count() > 0


def test_month_with_null_features_only_is_compared(spark):
    folder = scratch_path(spark, "snapshots")
    rows = [(i, f"{i}_7", 202401, "app") for i in range(4)] + [(i, None, 202402, "app") for i in range(2)]
    snaps = spark.createDataFrame(rows, "user_id bigint, features string, ds bigint, source string")
    snaps.withColumn("etl_time", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")).write.parquet(
        f"{folder}/feature_snapshots.parquet"
    )
    got = {tuple(r) for r in drift.psi_month_over_month(spark, folder).collect()}
    assert got == {("app", "num0", 202402, None), ("app", "num1", 202402, None)}
    summary = {tuple(r) for r in quantiles.snapshot_ingest(spark, folder).collect()}
    assert summary == {(202401, "app", 4, 2, 0, 4), (202402, "app", 2, None, 2, 0)}
