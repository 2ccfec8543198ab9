"""Reviews of what earlier runs stored: drift reports that reached an alert level, edges that moved, gaps to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.dates import comparison_months
from quillspark.functions.packed import feature_name, slot_count
from quillspark.operators.drift import psi_label
from quillspark.plans.common import DEFAULT_DS, DEFAULT_DS_LEN, DEFAULT_DS_START, DEFAULT_SOURCE, table
from quillspark.plans.quantiles import compute_month_edges
from quillspark.session import checkpointed

# PSI from which a feature is worth a look, and from which its model should not be trusted.
WARNING_PSI, ALERT_PSI = 0.1, 0.25


def alert_history(reports: DataFrame) -> DataFrame:
    """The highest PSI of every (source, ds, feature_index), its level, and when each level was first reached.

    `warning_since` and `alert_since` are the first `psi_between` labels in text order. NULL and NaN
    scores never count; a feature that has no others keeps its row, without a level.
    """
    score = F.when(~F.isnan("psi_score"), F.col("psi_score"))
    since = lambda level: F.min(F.when(score >= level, F.col("psi_between")))
    highest = F.col("max_psi")
    level = F.when(highest >= ALERT_PSI, "alert").when(highest >= WARNING_PSI, "warning").when(highest.isNotNull(), "stable")
    found = reports.groupBy("source", "ds", "feature_index").agg(
        F.max(score).alias("max_psi"), since(WARNING_PSI).alias("warning_since"), since(ALERT_PSI).alias("alert_since")
    )
    return found.select("source", "ds", "feature_index", "max_psi", level.alias("level"), "warning_since", "alert_since")


def psi_report_history(spark: SparkSession, tables_dir: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Alert levels of the stored reports of base months `first` to `last`, all months by default."""
    reports = table(spark, tables_dir, "psi_reports")
    if first is not None:
        reports = reports.where(F.col("ds") >= int(first))
    if last is not None:
        reports = reports.where(F.col("ds") <= int(last))
    return alert_history(reports)


def moved_edges(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Features whose stored edges differ from fresh ones: `feature_index, stored, fresh, moved`.

    Both frames have feature_index and quantiles. Lists are compared position by position at the
    32-bit precision of stored edges; a missing list, a missing position and a NULL element are all no
    edge. Equal stored lists of a feature count once, different ones give a row each.
    """
    stored = stored.select("feature_index", F.col("quantiles").cast("array<double>").alias("stored")).distinct()
    fresh = fresh.select("feature_index", F.col("quantiles").alias("fresh"))
    none = F.array().cast("array<double>")
    pairs = F.arrays_zip(F.coalesce("stored", none).alias("old"), F.coalesce("fresh", none).alias("new"))
    moved = F.filter(pairs, lambda p: ~p["old"].cast("float").eqNullSafe(p["new"].cast("float")))
    both = stored.join(fresh, "feature_index", "full_outer").withColumn("moved", F.size(moved))
    return both.where("moved > 0").select("feature_index", "stored", "fresh", "moved")


def quantile_edges_diff(spark: SparkSession, tables_dir: str, ds: int = DEFAULT_DS, source_name: str = DEFAULT_SOURCE) -> DataFrame:
    """Features of one month and source whose stored edges no longer fit its rows; nothing is written."""
    stored = table(spark, tables_dir, "quantile_edges").where((F.col("ds") == int(ds)) & (F.col("source_name") == source_name))
    return moved_edges(stored, compute_month_edges(table(spark, tables_dir, "feature_snapshots"), ds, source_name))


def backfill_gaps(
    snapshots: DataFrame, edges: DataFrame, reports: DataFrame, ds_start: int = DEFAULT_DS_START, ds_len: int = DEFAULT_DS_LEN
) -> DataFrame:
    """What a backfill has to do for each (source, ds) with snapshot rows: `width, bad_edges, missing_months`.

    `bad_edges` counts the features without exactly one stored edge list, `missing_months` lists the later
    months of the range that have rows but no complete stored report against ds. Both are NULL, as is
    `width`, if the rows of the month differ in width. Snapshots are read once and reduced to their widths.
    """
    counted = checkpointed(snapshots.groupBy("source", "ds", slot_count(F.col("features")).alias("w")).count())
    one = F.countDistinct("w") == 1
    months = counted.groupBy("source", "ds").agg(F.when(one, F.max("w")).cast("int").alias("width"))
    features = months.where("width is not null").select("source", "ds", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("i"))
    features = features.select("source", "ds", feature_name(F.col("i")).alias("feature_index"))

    part = ["source", "ds", "feature_index"]
    lists = edges.where("quantiles is not null").select(F.col("source_name").alias("source"), "ds", "feature_index", "quantiles").distinct()
    lists = lists.groupBy(*part).agg(F.count("*").alias("lists"))
    bad = features.join(lists, part, "left").groupBy("source", "ds").agg(F.count_if(~F.col("lists").eqNullSafe(F.lit(1))).cast("int").alias("bad_edges"))

    later = months.select("source", F.col("ds").alias("month")).where(F.col("month").isin(comparison_months(0, ds_start, ds_len)))
    needed = features.join(later, "source").where("month > ds").withColumn("psi_between", psi_label(F.col("ds"), F.col("month")))
    missing = needed.join(reports.select(*part, "psi_between").distinct(), [*part, "psi_between"], "left_anti")
    missing = missing.groupBy("source", "ds").agg(F.sort_array(F.collect_set("month")).alias("missing"))
    complete = F.when(F.col("width").isNotNull(), F.coalesce("missing", F.array().cast("array<bigint>")))
    return months.join(bad, ["source", "ds"], "left").join(missing, ["source", "ds"], "left").select(
        "source", "ds", "width", "bad_edges", complete.alias("missing_months")
    )


def drift_gap_report(spark: SparkSession, tables_dir: str, ds_start: int = DEFAULT_DS_START, ds_len: int = DEFAULT_DS_LEN) -> DataFrame:
    """Missing and unusable stored edges and reports per source and month."""
    tables = (table(spark, tables_dir, t) for t in ("feature_snapshots", "quantile_edges", "psi_reports"))
    return backfill_gaps(*tables, ds_start, ds_len)
