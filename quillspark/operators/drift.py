"""Population Stability Index (PSI): binning against stored edges, bin shares and PSI terms.

All steps stay in the JVM. Values are counted per (feature, period, value) before the edges are
attached, so the join and the binning touch distinct values rather than rows, and every later
step works on a table of features x periods x bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.session import bounded_broadcast

MISSING = "Missing"


def assign_bin(value: Column, bins: Column) -> Column:
    """`bin_i` for the 0-based position of the first edge strictly greater than the value.

    A value equal to an edge moves up, so bins are closed on the left; with no greater edge the
    bin is the list length, and an empty list gives `bin_0`. A NULL value or NULL list is `Missing`.
    """
    first_greater = F.array_position(F.transform(bins, lambda b: b > value), True)
    index = F.when(first_greater > 0, first_greater - 1).otherwise(F.size(bins))
    return F.when(value.isNull() | bins.isNull(), F.lit(MISSING)).otherwise(
        F.concat(F.lit("bin_"), index.cast("string"))
    )


def join_bin_edges(long_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Left-join each feature's edge list (`feature`, `bins`) onto long-form rows.

    The edge table has one row per feature, so it is broadcast after a size check.
    """
    return long_df.join(bounded_broadcast(edges.select("feature", "bins")), "feature", "left")


def bin_counts(
    long_df: DataFrame, edges: DataFrame, period_col: str = "ds", value_col: str = "value"
) -> DataFrame:
    """Rows per (feature, period, bin), `Missing` included; repeated rows count each time."""
    counted = long_df.groupBy("feature", period_col, value_col).agg(F.count(F.lit(1)).alias("n"))
    binned = join_bin_edges(counted, edges).withColumn(
        "bin", assign_bin(F.col(value_col), F.col("bins"))
    )
    return binned.groupBy("feature", period_col, "bin").agg(F.sum("n").cast("bigint").alias("cnt"))


def bin_shares(counts: DataFrame, period_col: str = "ds") -> DataFrame:
    """Adds `all_cnt`, the (feature, period) total, and `ratio = cnt / all_cnt`."""
    total = F.sum("cnt").over(Window.partitionBy("feature", period_col))
    return counts.withColumn("all_cnt", total.cast("bigint")).withColumn(
        "ratio", F.col("cnt") / F.col("all_cnt")
    )


def _lit_periods(periods: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(p)) for p in periods]).cast("array<bigint>")


def _shares_by_bin(shares: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """One row per (keys, feature, bin) with a map from period to that bin's share.

    Reading every share of a bin from one grouped row keeps the drift report a single linear
    plan: the shares are computed once, with no self-join.
    """
    return shares.groupBy(*keys, "feature", "bin").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(period_col), F.col("ratio")))).alias("_m")
    )


def pivot_bin_shares(
    shares: DataFrame, periods: Sequence[int], period_col: str = "ds"
) -> DataFrame:
    """Long pivot: each (feature, bin) seen in any period, for every listed period, with its share.

    The share is NULL where the bin has no rows in that period or the period has no rows.
    """
    g = _shares_by_bin(shares, [], period_col)
    return g.select("feature", "bin", F.explode(_lit_periods(periods)).alias(period_col), "_m").select(
        "feature", "bin", period_col, F.try_element_at("_m", F.col(period_col)).alias("ratio")
    )


def _term(a: Column, e: Column) -> Column:
    return (a - e) * F.ln(a / e)


def psi_terms(
    shares: DataFrame, base: int, comparisons: Sequence[int], period_col: str = "ds"
) -> DataFrame:
    """`(a - e) * ln(a / e)` per (feature, bin, comparison period); NULL when either share is NULL."""
    g = _shares_by_bin(shares, [], period_col)
    a = F.try_element_at("_m", F.lit(int(base)).cast("bigint"))
    e = F.try_element_at("_m", F.col(period_col))
    return g.select("feature", "bin", "_m", F.explode(_lit_periods(comparisons)).alias(period_col)).select(
        "feature", "bin", period_col, _term(a, e).alias("term")
    )


def psi_by_feature(terms: DataFrame, period_col: str = "ds") -> DataFrame:
    """PSI per feature and comparison period: the sum of non-NULL terms, NULL if there are none."""
    return terms.groupBy("feature", period_col).agg(F.sum("term").alias("psi"))


def psi_label(base: int | Column, month: Column) -> Column:
    """Report label `psi_{base}_{month}`."""
    base_col = base if isinstance(base, Column) else F.lit(str(base))
    return F.concat(F.lit("psi_"), base_col.cast("string"), F.lit("_"), month.cast("string"))


def unpivot_psi(psi: DataFrame, base: int, period_col: str = "ds") -> DataFrame:
    """Rows of (feature, `psi_{base}_{month}`, score), NULL scores kept."""
    return psi.select(
        "feature",
        psi_label(base, F.col(period_col)).alias("psi_between"),
        F.col("psi").alias("psi_score"),
    )


def psi_report(
    long_df: DataFrame,
    edges: DataFrame,
    base: int,
    comparisons: Sequence[int],
    period_col: str = "ds",
) -> DataFrame:
    """Unpivoted PSI of every feature: base period binned by `edges` against each comparison period."""
    shares = bin_shares(bin_counts(long_df, edges, period_col), period_col)
    terms = psi_terms(shares, base, comparisons, period_col)
    return unpivot_psi(psi_by_feature(terms, period_col), base, period_col)



def psi_for_runs(
    value_counts: DataFrame,
    runs: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    period_col: str = "ds",
) -> DataFrame:
    """PSI for many (base, comparisons) runs in one pass, e.g. every source or every base month.

    `value_counts` holds `keys..., feature, period, value, n` (rows per distinct value).
    `runs` holds `keys..., base, comparisons` with one row per run; `edges` holds
    `keys..., base, feature, bins` (a feature without a row is all `Missing`).
    Returns `keys..., base, feature, period, psi` with one row per feature of the run and
    comparison period, NULL where no bin is shared or the period has no rows.

    A period's counts fan out to every run that reads it; runs are few and the counts are
    already reduced to distinct values, so the fan-out stays small.
    """
    k = list(keys)
    run_months = runs.select(
        *k, "base", F.explode(F.array_union(F.array(F.col("base")), F.col("comparisons"))).alias(period_col)
    )
    per_run = value_counts.join(bounded_broadcast(run_months), [*k, period_col])
    binned = per_run.join(
        bounded_broadcast(edges.select(*k, "base", "feature", "bins")), [*k, "base", "feature"], "left"
    ).withColumn("bin", assign_bin(F.col("value"), F.col("bins")))
    counts = binned.groupBy(*k, "base", "feature", period_col, "bin").agg(F.sum("n").alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy(*k, "base", "feature", period_col))
    shares = counts.withColumn("ratio", F.col("cnt") / total)
    g = _shares_by_bin(shares, [*k, "base"], period_col)
    comps = bounded_broadcast(runs.select(*k, "base", "comparisons"))
    a = F.try_element_at("_m", F.col("base"))
    e = F.try_element_at("_m", F.col(period_col))
    terms = g.join(comps, [*k, "base"]).select(
        *k, "base", "feature", "_m", F.explode("comparisons").alias(period_col)
    ).select(*k, "base", "feature", period_col, _term(a, e).alias("term"))
    return terms.groupBy(*k, "base", "feature", period_col).agg(F.sum("term").alias("psi"))
