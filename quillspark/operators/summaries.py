"""Mergeable summaries of feature values: deciles over any months without reading their rows again.

Each month, source and feature has one summary: the number of its values and a KLL quantile sketch of
them. Summaries add up, so rows that arrive late only need a summary of their own, in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.packed import feature_name, slot_to_int, split_slots
from quillspark.operators.quantiles import N_BINS
from quillspark.session import checkpointed

# Keeps ranks within about 0.005 % of the number of values; up to this many values a sketch holds them all.
SKETCH_SIZE = 65535
SUMMARY_SCHEMA = (
    "feature_index string, n bigint, sketch binary, least_width int, most_width int, deliveries array<string>, ds bigint, source string"
)
PARTITION = ("ds", "source")


def summarise(rows: DataFrame, delivery: str) -> DataFrame:
    """One summary per month, source and feature of packed snapshot rows, in one pass.

    Rows with NULL features add a summary without a feature, so that their month and source are known.
    """
    slots = split_slots(F.col("features"))
    width = F.when(F.col("features").isNotNull(), F.size(slots))
    values = rows.select(*PARTITION, width.alias("width"), F.posexplode_outer(slots).alias("idx", "slot")).select(
        *PARTITION, "width", feature_name(F.col("idx")).alias("feature_index"), slot_to_int(F.col("slot")).cast("double").alias("value")
    )
    return values.groupBy("feature_index", *PARTITION).agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
        F.min("width").alias("least_width"), F.max("width").alias("most_width"), F.array(F.lit(delivery)).alias("deliveries"),
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries that are equal in `keys` added up."""
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        F.min("least_width").alias("least_width"), F.max("most_width").alias("most_width"),
        F.array_distinct(F.flatten(F.collect_list("deliveries"))).alias("deliveries"),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none before the first delivery."""
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def add_delivery(rows: DataFrame, path: str, delivery: str) -> None:
    """Add newly arrived snapshot rows to the summaries in `path`.

    Only the months and sources in `rows` are rewritten, from their stored summaries and the new rows.
    Each of them notes its deliveries: one that is repeated, after a stop half-way for instance, adds nothing twice.
    """
    fresh = checkpointed(summarise(rows, delivery))
    stored = read_summaries(rows.sparkSession, path)
    known = stored.where(F.array_contains("deliveries", delivery)).select(*PARTITION).distinct()
    fresh = fresh.join(known, [*PARTITION], "left_anti")
    touched = stored.join(fresh.select(*PARTITION).distinct(), [*PARTITION], "left_semi")
    merged = checkpointed(merge_summaries(touched.unionByName(fresh), "feature_index", *PARTITION))
    merged.repartition(*PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION).parquet(path)


def pooled_edges(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decile edges per source and feature over all `summaries`, and the sources left out.

    The first frame has source, feature_index, n and edges (empty if there are no values). The second has the
    sources whose rows differ in width or have no features, as source, least_width and most_width.
    """
    widths = summaries.groupBy("source").agg(F.min("least_width").alias("least_width"), F.max("most_width").alias("most_width"))
    sound = F.coalesce(F.col("least_width") == F.col("most_width"), F.lit(False))
    pooled = merge_summaries(summaries.where("feature_index is not null"), "source", "feature_index")
    pooled = pooled.join(widths.where(sound).select("source"), "source", "left_semi")
    ranks = F.array(*[F.lit(k / N_BINS) for k in range(1, N_BINS)])
    edges = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)).otherwise(F.array().cast("array<double>"))
    return pooled.select("source", "feature_index", "n", edges.alias("edges")), widths.where(~sound)
