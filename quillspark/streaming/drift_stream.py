"""Incremental drift: bin counts of a source are kept as streaming state, PSI is read off them.

Snapshot rows arrive as files. Each micro-batch is parsed at the base month's width, binned
against the base month's stored edges (a static, broadcast side) and added to per
(feature, month, bin) counts held in Spark's state store. Late rows of an earlier month simply
update that month's counts. The checkpoint makes a restart resume without counting a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import drift as D
from quillspark.operators.features import check_single_width, long_features
from quillspark.plans.common import DEFAULT_DS, DEFAULT_SOURCE, table
from quillspark.session import bounded_broadcast, scratch_path
from quillspark.sources import scans
from quillspark.streaming.sources import stream_table


def start_drift_counts(
    spark: SparkSession,
    tables_dir: str,
    ds: int,
    source: str,
    checkpoint: str,
    counts_path: str,
    stream_dir: str | None = None,
):
    """Start the streaming count query; returns the `StreamingQuery` (runs until all input is read)."""
    snaps = table(spark, tables_dir, "feature_snapshots")
    width = check_single_width(scans.scan_feature_snapshot(snaps, ds, source))
    edges = bounded_broadcast(scans.scan_bin_edges(table(spark, tables_dir, "quantile_edges"), ds, source))
    rows = stream_table(spark, stream_dir or tables_dir, "feature_snapshots")
    rows = rows.where((F.col("source") == F.lit(source)) & (F.col("ds") >= F.lit(int(ds))))
    long = long_features(rows, width)
    binned = long.join(edges, "feature", "left").withColumn("bin", D.assign_bin(F.col("value"), F.col("bins")))
    counts = binned.groupBy("feature", "ds", "bin").agg(F.count(F.lit(1)).alias("cnt"))

    def store(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )


def psi_from_counts(spark: SparkSession, counts_path: str, ds: int) -> DataFrame:
    """PSI of every later month in the stored counts against base month `ds`."""
    counts = spark.read.schema("feature string, ds bigint, bin string, cnt bigint").parquet(counts_path)
    months = sorted(int(r["ds"]) for r in counts.where(F.col("ds") > int(ds)).select("ds").distinct().collect())
    shares = D.bin_shares(counts)
    terms = D.psi_terms(shares, int(ds), months)
    report = D.unpivot_psi(D.psi_by_feature(terms), int(ds))
    return report.select(F.col("feature").alias("feature_index"), "psi_between", "psi_score")


def drift_stream(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source: str = DEFAULT_SOURCE,
    state_path: str | None = None,
    stream_dir: str | None = None,
) -> DataFrame:
    """Run (or resume) the streaming counts until the input is read, then return the PSI report."""
    base = state_path or scratch_path(spark, "drift_stream")
    query = start_drift_counts(spark, tables_dir, ds, source, f"{base}/checkpoint", f"{base}/counts", stream_dir)
    query.awaitTermination()
    return psi_from_counts(spark, f"{base}/counts", ds)
