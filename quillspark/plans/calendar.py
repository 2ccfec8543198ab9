"""Calendar tables over the partition keys of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions import dates
from quillspark.plans.common import DEFAULT_DS_LEN, DEFAULT_DS_START, table


def _snapshot_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feature_snapshots").select("ds").distinct()


def shift_days(spark: SparkSession, tables_dir: str, n: int = -1) -> DataFrame:
    """Every scored row's day key moved by `n` days."""
    scores = table(spark, tables_dir, "model_scores")
    return scores.select("row_id", "ds", dates.shift_days(F.col("ds"), n).alias("shifted"))


def shift_months(spark: SparkSession, tables_dir: str, n: int = -1) -> DataFrame:
    """Every snapshot month moved by `n` months."""
    return _snapshot_months(spark, tables_dir).select("ds", dates.shift_months(F.col("ds"), n).alias("shifted"))


def month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last calendar day of every snapshot month."""
    return _snapshot_months(spark, tables_dir).select("ds", dates.month_end(F.col("ds")).alias("month_end"))


def last_weekday_of_month(spark: SparkSession, tables_dir: str, weekday: int = 0) -> DataFrame:
    """The last `weekday` (0 or 7 Sunday .. 6 Saturday) of every snapshot month."""
    return _snapshot_months(spark, tables_dir).select(
        "ds", dates.last_weekday_of_month(F.col("ds"), weekday).alias("last_day")
    )


def period_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month end of every distinct day key of the scores and month key of the snapshots."""
    days = table(spark, tables_dir, "model_scores").select(F.col("ds").alias("key"))
    months = table(spark, tables_dir, "feature_snapshots").select(F.col("ds").cast("string").alias("key"))
    keys = days.unionByName(months).distinct()
    return keys.select("key", dates.period_end(F.col("key")).alias("period_end"))


def comparison_months(
    spark: SparkSession, tables_dir: str, ds_start: int = DEFAULT_DS_START, ds_len: int = DEFAULT_DS_LEN
) -> DataFrame:
    """For every snapshot month as base, the months of the range that fall after it."""
    bases = _snapshot_months(spark, tables_dir)
    months = dates.comparison_months_col(F.col("ds"), ds_start, ds_len)
    return bases.select(F.col("ds").alias("base"), F.explode(months).alias("month"))


def month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot month: previous and next month, month end, last Sunday and number of days."""
    ds = F.col("ds")
    return _snapshot_months(spark, tables_dir).select(
        "ds",
        dates.shift_months(ds, -1).alias("prev_month"),
        dates.shift_months(ds, 1).alias("next_month"),
        dates.month_end(ds).alias("month_end"),
        dates.last_weekday_of_month(ds, 0).alias("last_sunday"),
        dates.days_in_month(ds).alias("days"),
    )
