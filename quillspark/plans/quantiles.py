"""Decile-edge jobs: compute edges per (month, source) and keep the partitioned edge store current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.dates import add_months_to_key
from quillspark.operators.features import (
    FeatureWidthError,
    check_single_width,
    counts_at_width,
    long_features,
    long_features_by_partition,
    modal_widths_of,
    partition_widths,
    slot_value_counts,
    width_histogram,
    width_table,
)
from quillspark.operators.quantiles import approx_edges, edges_from_value_counts, exact_edges
from quillspark.operators.summaries import add_delivery, pooled_edges, read_summaries
from quillspark.plans.common import DEFAULT_DS, DEFAULT_SOURCE, log, table
from quillspark.session import bounded_broadcast, checkpointed, scratch_path
from quillspark.sources import scans
from quillspark.sources.sinks import read_edge_store, seed_edge_store, sink_bin_edges


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feature_snapshots")


def feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nine decile edges of every feature of every (ds, source), each at its modal width.

    One scan: slots are counted at their rows' own widths and stored, the modal widths are read
    off that table, and the counts at those widths are stored in turn and feed the exact ranking.
    """
    snaps = _snapshots(spark, tables_dir)
    slots = checkpointed(slot_value_counts(snaps))
    widths = width_table(spark, modal_widths_of(slots), ["ds", "source"], snaps.schema)
    counts = counts_at_width(slots, widths)
    return edges_from_value_counts(counts, ["ds", "source", "feature"], count_col="n")


def feature_quantiles_approx(spark: SparkSession, tables_dir: str, relative_error: float = 1e-4) -> DataFrame:
    """Approximate decile edges of every feature of every (ds, source) from a quantile sketch."""
    long = long_features_by_partition(_snapshots(spark, tables_dir))
    return approx_edges(long, ["ds", "source", "feature"], relative_error=relative_error)


def compute_month_edges(snapshots: DataFrame, ds: int, source_name: str) -> DataFrame:
    """Edges `(feature_index, quantiles)` of one month and source; fails when widths differ."""
    rows = scans.scan_feature_snapshot(snapshots, ds, source_name)
    width = check_single_width(rows)
    edges = exact_edges(long_features(rows, width), ["feature"])
    return edges.select(F.col("feature").alias("feature_index"), F.col("edges").alias("quantiles"))


def quantile_job(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source_name: str = DEFAULT_SOURCE,
    store_path: str | None = None,
) -> DataFrame:
    """Edges of one month and source, stored as that partition of the edge store.

    Without `store_path` a new store is seeded from the given edges table first. Only the
    `(ds, source_name)` partition is replaced; the width check runs before anything is written.
    Returns the written partition read back.
    """
    if store_path is None:
        store_path = scratch_path(spark, "edge_store")
        seed_edge_store(table(spark, tables_dir, "quantile_edges"), store_path)
    edges = compute_month_edges(_snapshots(spark, tables_dir), ds, source_name)
    sink_bin_edges(edges, store_path, ds, source_name)
    back = read_edge_store(spark, store_path)
    return back.where((F.col("ds") == F.lit(int(ds))) & (F.col("source_name") == F.lit(source_name)))


def sink_bin_edges_query(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source_name: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Seed a store from the edges table, write fresh edges for one partition, read all back."""
    store_path = scratch_path(spark, "edge_store")
    seed_edge_store(table(spark, tables_dir, "quantile_edges"), store_path)
    edges = compute_month_edges(_snapshots(spark, tables_dir), ds, source_name)
    sink_bin_edges(edges, store_path, ds, source_name)
    return read_edge_store(spark, store_path)


def _months(first: int, last: int) -> list[int]:
    out, m = [], int(first)
    while m <= int(last):
        out.append(m)
        m = add_months_to_key(m, 1)
    return out


def _recorded(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).collect()
        return df
    except Exception as exc:  # no log before the first run
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def run_quantile_backfill(
    spark: SparkSession,
    tables_dir: str,
    source_name: str,
    first: int,
    last: int,
    store_path: str,
) -> dict[int, str]:
    """Compute and store edges for every month of `first..last` of one source, resumably.

    Months already recorded in `<store_path>/_backfill_log` are skipped. The remaining months are
    read once: every slot is counted at its row's width and stored, the width histogram is read
    off those counts, and the months with one width are ranked from them. Each month is written
    as its own partition and then recorded. Returns a report of skipped and failed months.
    """
    log_path = f"{store_path}/_backfill_log"
    done_df = _recorded(spark, log_path, "ds bigint, source_name string")
    done = set()
    if done_df is not None:
        done = {int(r["ds"]) for r in done_df.where(F.col("source_name") == source_name).collect()}
    months = [m for m in _months(first, last) if m not in done]
    report: dict[int, str] = {m: "already finished" for m in _months(first, last) if m in done}
    if not months:
        return report
    snaps = _snapshots(spark, tables_dir).where(
        (F.col("source") == F.lit(source_name)) & F.col("ds").isin(months)
    )
    slots = checkpointed(slot_value_counts(snaps, ["ds"]))
    hist = slots.where(F.col("idx") == 0).groupBy("ds", "w").agg(F.sum("n").alias("rows"))
    widths: dict[int, list] = {}
    for r in hist.collect():
        widths.setdefault(int(r["ds"]), []).append((r["w"], r["rows"]))
    good = {}
    for m in months:
        w = widths.get(m, [])
        if not w:
            report[m] = "skipped: no rows"
        elif len(w) != 1:
            report[m] = f"failed: widths {sorted(w)}"
        else:
            good[m] = w[0][0]
    for m, why in sorted(report.items()):
        log.warning("quantile backfill %s %s: %s", source_name, m, why)
    if good:
        wtab = spark.createDataFrame(list(good.items()), "ds bigint, width int")
        counts = counts_at_width(slots, wtab, ["ds"])
        edges = edges_from_value_counts(counts, ["ds", "feature"], count_col="n")
        out = checkpointed(edges.select(
            F.col("feature").alias("feature_index"),
            F.col("edges").alias("quantiles"),
            "ds",
            F.lit(source_name).alias("source_name"),
        ))
        # A month is recorded as soon as it is stored, so a stopped run repeats only unfinished ones.
        for m in sorted(good):
            (
                out.where(F.col("ds") == m).coalesce(1).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ds", "source_name").orc(store_path)
            )
            spark.createDataFrame([(m, source_name)], "ds bigint, source_name string") \
                .write.mode("append").parquet(log_path)
    return report


def quantile_backfill(
    spark: SparkSession,
    tables_dir: str,
    source_name: str = DEFAULT_SOURCE,
    first: int = 202401,
    last: int = 202412,
    store_path: str | None = None,
) -> DataFrame:
    """Edges for every month of a range of one source, stored per month; returns the range read back."""
    if store_path is None:
        store_path = scratch_path(spark, "edge_store")
        seed_edge_store(table(spark, tables_dir, "quantile_edges"), store_path)
    run_quantile_backfill(spark, tables_dir, source_name, first, last, store_path)
    finished = _recorded(spark, f"{store_path}/_backfill_log", "ds bigint, source_name string")
    written = [] if finished is None else [
        int(r["ds"]) for r in finished.where(F.col("source_name") == source_name).collect()
    ]
    months = [m for m in _months(first, last) if m in set(written)]
    back = read_edge_store(spark, store_path)
    return back.where((F.col("source_name") == F.lit(source_name)) & F.col("ds").isin(months))


def stale_partitions(snapshots: DataFrame, written: DataFrame | None, as_of: str) -> DataFrame:
    """(ds, source) partitions with a row loaded after their edges were written and by `as_of`.

    `written` holds `ds, source_name, written_at`; a partition with no record counts as written
    at the end of the month after its own.
    """
    next_after = F.to_timestamp(
        F.date_format(F.add_months(F.to_date(F.col("ds").cast("string"), "yyyyMM"), 2), "yyyy-MM-dd")
    ).cast("timestamp_ntz")
    marks = snapshots.select("ds", "source", "etl_time")
    if written is not None:
        last = written.groupBy("ds", "source_name").agg(F.max("written_at").alias("written_at"))
        marks = marks.join(
            bounded_broadcast(last.withColumnRenamed("source_name", "source")), ["ds", "source"], "left"
        )
    else:
        marks = marks.withColumn("written_at", F.lit(None).cast("timestamp_ntz"))
    since = F.coalesce(F.col("written_at"), next_after)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    stale = marks.where((F.col("etl_time") > since) & (F.col("etl_time") <= cutoff))
    return stale.select("ds", "source").distinct()


def quantile_refresh_late_rows(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2025-12-31 00:00:00",
    store_path: str | None = None,
) -> DataFrame:
    """Recompute edges only for partitions that received rows after their edges were written.

    Edges use every row loaded up to `as_of`. Partitions whose width check fails are reported and
    left as they are. Each refreshed partition is overwritten in the store and its write time
    (`as_of`, the data cut-off) recorded in `<store_path>/_refresh_log`.
    """
    if store_path is None:
        store_path = scratch_path(spark, "edge_store")
        seed_edge_store(table(spark, tables_dir, "quantile_edges"), store_path)
    log_path = f"{store_path}/_refresh_log"
    written = _recorded(spark, log_path, "ds bigint, source_name string, written_at timestamp_ntz")
    snaps = _snapshots(spark, tables_dir)
    stale = stale_partitions(snaps, written, as_of)
    upto = snaps.where(F.col("etl_time") <= F.lit(as_of).cast("timestamp_ntz"))
    rows = upto.join(bounded_broadcast(stale), ["ds", "source"])
    hist = width_histogram(rows, ["ds", "source"])
    n_widths = F.count(F.lit(1)).over(Window.partitionBy("ds", "source"))
    ok = hist.withColumn("_n", n_widths).where("_n = 1").select("ds", "source", "width")
    edges = exact_edges(
        long_features(rows.join(bounded_broadcast(ok), ["ds", "source"]), "width", keep=("ds", "source")),
        ["ds", "source", "feature"],
    )
    out = edges.select(
        "ds",
        F.col("source").alias("source_name"),
        F.col("feature").alias("feature_index"),
        F.col("edges").alias("quantiles"),
    )
    path = scratch_path(spark, "refreshed_edges")
    out.write.parquet(path)
    refreshed = spark.read.parquet(path)
    (
        refreshed.select("feature_index", "quantiles", "ds", "source_name")
        .repartition("ds", "source_name").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds", "source_name").orc(store_path)
    )
    refreshed.select("ds", "source_name").distinct().withColumn(
        "written_at", F.lit(as_of).cast("timestamp_ntz")
    ).write.mode("append").parquet(log_path)
    return refreshed


def pooled_quantile_job(
    spark: SparkSession, tables_dir: str, first: int = 202401, last: int = 202406, store_path: str | None = None
) -> DataFrame:
    """Decile edges of every source over the months `first` to `last`, from stored summaries alone.

    The rows loaded by the end of the last month are one delivery to the summary store, those loaded later
    another, as in a run at that time and one that catches up. Sources without a single width are logged.
    """
    path = store_path or scratch_path(spark, "value_summaries")
    rows = _snapshots(spark, tables_dir).where(F.col("ds").between(int(first), int(last)))
    end = F.to_timestamp(F.lit(str(add_months_to_key(last, 1))), "yyyyMM").cast("timestamp_ntz")
    in_time = F.coalesce(F.col("etl_time") < end, F.lit(True))
    add_delivery(rows.where(in_time), path, f"by {last}")
    add_delivery(rows.where(~in_time), path, f"after {last}")
    edges, left_out = pooled_edges(read_summaries(spark, path).where(F.col("ds").between(int(first), int(last))))
    for r in left_out.collect():
        log.warning("pooled deciles of source %s left out: widths %s to %s", r["source"], r["least_width"], r["most_width"])
    return edges


def snapshot_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the raw snapshot, check every (ds, source) for one width and quarantine rows that break it.

    Good rows go to `<out>/good`, bad rows (NULL features or another width) to `<out>/quarantine`,
    both partitioned by ds and source. The input is read twice, for the widths and for the rows; a
    large month is written by many tasks. Returns one summary row per
    partition: rows, expected width, bad rows and rows loaded after 00:00 of the eighth day of
    the following month.
    """
    out = out_path or scratch_path(spark, "snapshot_ingest")
    snaps = _snapshots(spark, tables_dir)
    widths = F.broadcast(partition_widths(snaps))  # one row per month and source
    flagged = snaps.join(widths, ["ds", "source"], "left").withColumn(
        "quality",
        F.when(
            F.col("features").isNotNull()
            & (F.size(F.split(F.col("features"), "_", -1)) == F.col("width")),
            F.lit("good"),
        ).otherwise(F.lit("quarantine")),
    )
    (
        flagged.select("user_id", "features", "etl_time", "width", "quality", "ds", "source")
        .hint("rebalance", F.col("quality"), F.col("ds"), F.col("source"))
        .write.partitionBy("quality", "ds", "source")
        .parquet(out)
    )
    stored = spark.read.schema(
        "user_id bigint, features string, etl_time timestamp_ntz, width int, quality string, ds bigint, source string"
    ).parquet(out)
    eighth = F.to_timestamp(
        F.date_format(F.date_add(F.add_months(F.to_date(F.col("ds").cast("string"), "yyyyMM"), 1), 7), "yyyy-MM-dd")
    ).cast("timestamp_ntz")
    return stored.groupBy("ds", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("width").cast("int").alias("width"),
        F.count_if(F.col("quality") == "quarantine").alias("bad_rows"),
        F.count_if(F.col("etl_time") > eighth).alias("late_rows"),
    )
