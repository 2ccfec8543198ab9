"""Packed feature rows: width checks, wide and long (unpivoted) forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions.packed import feature_name, padded_slots, slot_count, slot_to_double, slot_to_int, split_slots
from quillspark.session import bounded_broadcast


class FeatureWidthError(ValueError):
    """Rows of one partition do not share a single slot count, or there are none."""


def split_packed_features(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Replace the packed string with its array of slots, keeping empty slots."""
    cols = [c for c in df.columns if c != features_col]
    return df.select(*cols, split_slots(F.col(features_col)).alias("slots"))


def width_histogram(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per slot count (non-NULL features only), per group."""
    return (
        df.where(F.col("features").isNotNull())
        .groupBy(*group_cols, slot_count(F.col("features")).alias("width"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_single_width(df: DataFrame) -> int:
    """The one slot count of `df`'s rows; raises `FeatureWidthError` with the histogram otherwise.

    Only the histogram (one row per distinct width) reaches the driver.
    """
    hist = sorted((r["width"], r["rows"]) for r in width_histogram(df).collect())
    if len(hist) != 1:
        raise FeatureWidthError(f"expected exactly one feature width, found {hist}")
    return int(hist[0][0])


def modal_width(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, the slot count shared by most non-NULL rows; ties go to the smaller count."""
    hist = width_histogram(df, group_cols)
    w = Window.partitionBy(*group_cols).orderBy(F.desc("rows"), F.asc("width"))
    return (
        hist.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select(*group_cols, "width")
    )


def expand_feature_columns(df: DataFrame, width: int, keep: Sequence[str] = ("ds",)) -> DataFrame:
    """Wide form: slot `i` becomes the integer column `num{i}` for `i < width`."""
    slots = split_slots(F.col("features"))
    return df.select(*keep, *[slot_to_int(F.get(slots, i)).alias(f"num{i}") for i in range(width)])


def unpivot_wide(df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]) -> DataFrame:
    """Wide feature columns to `(id..., feature, value)` rows, keeping NULL values."""
    return df.unpivot(list(id_cols), list(feature_cols), "feature", "value")


def long_features(
    df: DataFrame,
    width: int | str,
    keep: Sequence[str] = ("ds",),
    as_double: bool = False,
) -> DataFrame:
    """Long form straight from the packed string: one row per input row and slot index below width.

    `width` is a constant or the name of a per-row width column. Each row yields exactly `width`
    rows; slots past the end of a short row and junk slots give NULL values.
    """
    width_col = F.col(width) if isinstance(width, str) else F.lit(width)
    exploded = df.select(*keep, F.posexplode(padded_slots(F.col("features"), width_col)).alias("idx", "slot"))
    parse = slot_to_double if as_double else slot_to_int
    return exploded.select(*keep, feature_name(F.col("idx")).alias("feature"), parse(F.col("slot")).alias("value"))


def partition_widths(df: DataFrame, part_cols: Sequence[str] = ("ds", "source")) -> DataFrame:
    """Modal width of every partition as a small literal table.

    The histogram has one row per partition and width, so it is collected as metadata; the
    returned frame holds one row per partition and can be broadcast without a size probe.
    """
    spark = df.sparkSession
    best: dict[tuple, tuple] = {}
    for r in width_histogram(df, part_cols).collect():
        key = tuple(r[c] for c in part_cols)
        cand = (-r["rows"], r["width"])
        if key not in best or cand < best[key]:
            best[key] = cand
    schema = T.StructType([*[df.schema[c] for c in part_cols], T.StructField("width", T.IntegerType())])
    return spark.createDataFrame([(*k, int(v[1])) for k, v in best.items()], schema)


def long_features_by_partition(
    df: DataFrame,
    part_cols: Sequence[str] = ("ds", "source"),
    keep: Sequence[str] = ("ds", "source"),
    as_double: bool = False,
) -> DataFrame:
    """Long form where each `(ds, source)` partition uses its own modal width."""
    widths = F.broadcast(partition_widths(df, part_cols))
    joined = df.join(widths, list(part_cols), "inner")
    return long_features(joined, "width", keep=keep, as_double=as_double)


def slot_value_counts(
    df: DataFrame, part_cols: Sequence[str] = ("ds", "source"), as_double: bool = False
) -> DataFrame:
    """Rows per (partition, row width `w`, slot index `idx`, parsed `value`): `n`, from one pass.

    Every slot of every row is counted at the row's own width, so the width of each partition can
    be chosen afterwards from this compact table (see `modal_widths_of` and `counts_at_width`)
    instead of from a second scan. Rows with NULL features appear once with `w` and `idx` NULL.
    """
    slots = split_slots(F.col("features"))
    width = F.when(F.col("features").isNotNull(), F.size(slots))
    exploded = df.select(*part_cols, width.alias("w"), F.posexplode_outer(slots).alias("idx", "slot"))
    parse = slot_to_double if as_double else slot_to_int
    return exploded.groupBy(*part_cols, "w", "idx", parse(F.col("slot")).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )


def modal_widths_of(slot_counts: DataFrame, part_cols: Sequence[str] = ("ds", "source")) -> dict[tuple, int]:
    """Most common row width of every partition (ties: the smaller) from `slot_value_counts`.

    Slot 0 exists in every non-NULL row, so its counts are the rows per width; only this
    histogram (one row per partition and width) reaches the driver.
    """
    hist = slot_counts.where(F.col("idx") == 0).groupBy(*part_cols, "w").agg(F.sum("n").alias("rows"))
    best: dict[tuple, tuple] = {}
    for r in hist.collect():
        key = tuple(r[c] for c in part_cols)
        cand = (-r["rows"], r["w"])
        if key not in best or cand < best[key]:
            best[key] = cand
    return {k: int(v[1]) for k, v in best.items()}


def counts_at_width(
    slot_counts: DataFrame, widths: DataFrame, part_cols: Sequence[str] = ("ds", "source")
) -> DataFrame:
    """`(partition..., width, feature, value, n)`: value counts as if every row were read at `width`.

    `widths` holds `part_cols..., width` (a partition may be listed at several widths). Slots at
    or past `width` are ignored, slots missing from a short row and every slot of a NULL row count
    as NULL values: the same counts as `long_features` at that width, without rescanning rows.
    `widths` is one row per listed partition and width, so it is broadcast.
    """
    p = list(part_cols)
    joined = slot_counts.join(F.broadcast(widths), p)
    present = joined.where(F.col("idx").isNotNull() & (F.col("idx") < F.col("width"))).select(
        *p, "width", F.col("idx"), "value", "n"
    )
    rows_per_width = joined.where(F.col("idx").isNull() | (F.col("idx") == 0)).groupBy(*p, "width", "w").agg(
        F.sum("n").alias("n")
    )
    short = rows_per_width.where(F.col("w").isNull() | (F.col("w") < F.col("width"))).select(
        *p,
        "width",
        F.explode(F.sequence(F.coalesce(F.col("w"), F.lit(0)), F.col("width") - 1)).alias("idx"),
        F.lit(None).cast(slot_counts.schema["value"].dataType).alias("value"),
        "n",
    )
    both = present.unionByName(short)
    return both.groupBy(*p, "width", feature_name(F.col("idx")).alias("feature"), "value").agg(
        F.sum("n").alias("n")
    )


def width_table(spark, widths: dict[tuple, int], part_cols: Sequence[str], schema: T.StructType) -> DataFrame:
    """A small literal `(part_cols..., width)` frame from a dict keyed by partition."""
    fields = [schema[c] for c in part_cols]
    out = T.StructType([*fields, T.StructField("width", T.IntegerType())])
    return spark.createDataFrame([(*k, int(w)) for k, w in widths.items()], out)
