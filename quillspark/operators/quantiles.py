"""Decile edges per feature: exact rank rule and the approximate sketch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.buckets import order_bucket
from quillspark.session import checkpointed

# Nine edges (0.1 .. 0.9) per feature, and the sketch's relative rank error.
N_BINS = 10
RELATIVE_ERROR = 1e-4


def value_counts(long_df: DataFrame, group_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """Rows per group and value, NULL values included; partial aggregation shrinks the shuffle."""
    return long_df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt"))


def exact_edges(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    bins: int = N_BINS,
    out_col: str = "edges",
) -> DataFrame:
    """Exact edges: edge `k` of `bins - 1` is the value at 1-based rank `ceil(k * n / bins)`.

    `n` counts the group's non-NULL values, repeats included. Edges are observed values and
    repeats are kept. A group whose values are all NULL gets an empty list.

    Values are first counted per (group, value), so repeats of a value cost one row however
    common it is; the ranking then works on distinct values (see `edges_from_value_counts`).
    """
    counts = value_counts(long_df, group_cols, value_col)
    return edges_from_value_counts(counts, group_cols, value_col, "cnt", bins, out_col)


def _supplied_edges(before: Column, upto: Column, n: Column, bins: int) -> tuple[Column, Column]:
    """First and last edge number held by ranks `before+1 .. upto` of `n`, clipped to 1 .. bins-1.

    Edge k sits at rank ceil(k*n/bins), so the ranks hold k = floor(bins*before/n) + 1 ..
    floor(bins*upto/n).
    """
    k_lo = F.greatest(_floor_div(F.lit(bins) * before, n) + 1, F.lit(1))
    k_hi = F.least(_floor_div(F.lit(bins) * upto, n), F.lit(bins - 1))
    return k_lo.cast("int"), k_hi.cast("int")


def _floor_div(x: Column, n: Column) -> Column:
    """Exact `x div n` of non-negative integers: the remainder is taken off before dividing."""
    return ((x - F.pmod(x, n)) / n).cast("bigint")


def edges_from_value_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    count_col: str = "cnt",
    bins: int = N_BINS,
    out_col: str = "edges",
    store: bool = True,
) -> DataFrame:
    """Exact rank-rule edges from pre-counted `(group..., value, count)` rows (see `exact_edges`).

    A group's values are cut into order-preserving buckets (`order_bucket`). Bucket totals, one
    small row per (group, bucket), give each bucket the number of values below it; only the few
    buckets that hold an edge rank are then sorted, each in its own task. No group, however many
    rows or distinct values it has, is ranked in one task, and nothing is broadcast. The counts
    are checkpointed (eagerly), since three branches read them; a caller whose counts are already
    stored passes `store=False`.
    """
    g = list(group_cols)
    nonnull = F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(F.lit(0))
    # Read three times below (bucket totals, ranking, group list): stored once in the shared
    # checkpoint folder so the input is scanned and counted once.
    keyed = counts.select(*g, value_col, nonnull.alias("_c"), order_bucket(F.col(value_col)).alias("_b"))
    if store:
        keyed = checkpointed(keyed)

    blocks = keyed.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    lower = Window.partitionBy(*g).orderBy(F.col("_b").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    blocks = blocks.select(
        *g,
        "_b",
        "_bc",
        (F.sum("_bc").over(lower) - F.col("_bc")).alias("_start"),
        F.sum("_bc").over(Window.partitionBy(*g)).alias("_n"),
    )
    b_lo, b_hi = _supplied_edges(F.col("_start"), F.col("_start") + F.col("_bc"), F.col("_n"), bins)
    wanted = blocks.where((F.col("_n") > 0) & (F.col("_bc") > 0) & (b_lo <= b_hi)).select(
        *g, "_b", "_start", "_n"
    )

    inside = Window.partitionBy(*g, "_b").orderBy(F.col(value_col).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        keyed.where(F.col(value_col).isNotNull())
        .join(wanted, [*g, "_b"])
        .select(*g, value_col, "_n", (F.col("_start") + F.sum("_c").over(inside)).alias("_cum"), "_c")
    )
    k_lo, k_hi = _supplied_edges(F.col("_cum") - F.col("_c"), F.col("_cum"), F.col("_n"), bins)
    hits = ranked.where(k_lo <= k_hi).select(
        *g,
        F.transform(
            F.sequence(k_lo, k_hi),
            lambda k: F.struct(k.alias("k"), F.col(value_col).cast("double").alias("v")),
        ).alias("_hits"),
    )
    found = hits.groupBy(*g).agg(
        F.transform(F.array_sort(F.flatten(F.collect_list("_hits"))), lambda s: s["v"]).alias(out_col)
    )
    groups = blocks.select(*g).distinct()
    return groups.join(found, g, "left").select(
        *g, F.coalesce(F.col(out_col), F.array().cast("array<double>")).alias(out_col)
    )


def approx_edges(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    bins: int = N_BINS,
    relative_error: float = RELATIVE_ERROR,
    out_col: str = "edges",
) -> DataFrame:
    """Approximate edges from a mergeable quantile sketch (`percentile_approx`).

    Each edge is an observed value within `relative_error * n` ranks of its target; all-NULL groups
    get an empty list. The sketch aggregates partially on each task, with no driver round trip.
    """
    probs = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    accuracy = int(round(1 / relative_error))
    sketch = F.percentile_approx(F.col(value_col).cast("double"), probs, accuracy)
    return long_df.groupBy(*group_cols).agg(
        F.coalesce(sketch, F.array().cast("array<double>")).alias(out_col)
    )
