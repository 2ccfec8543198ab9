"""Scans of the input tables with partition-column predicates that reach the Parquet reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EdgeConflictError(ValueError):
    """One feature has two different stored edge lists in the same partition."""


def scan_feature_snapshot(snapshots: DataFrame, ds: int, source: str) -> DataFrame:
    """One month of one source (exact, case-sensitive match): `user_id, features, ds`."""
    return snapshots.where((F.col("ds") == F.lit(int(ds))) & (F.col("source") == F.lit(source))).select(
        "user_id", "features", "ds"
    )


def scan_feature_months(snapshots: DataFrame, months: Sequence[int], source: str) -> DataFrame:
    """The listed months of one source: `user_id, features, ds`, repeats and NULL features kept."""
    wanted = [int(m) for m in months]
    return snapshots.where(F.col("ds").isin(wanted) & (F.col("source") == F.lit(source))).select(
        "user_id", "features", "ds"
    )


def scan_bin_edges(edges_table: DataFrame, ds: int, source_name: str, check: bool = True) -> DataFrame:
    """Stored edges of one partition as `(feature, bins)`, identical copies counted once.

    Edges are widened to doubles. NULL and empty lists are kept as they are. With `check`, two
    different lists for one feature raise `EdgeConflictError`; only the conflicting feature names
    reach the driver.
    """
    part = edges_table.where(
        (F.col("ds") == F.lit(int(ds))) & (F.col("source_name") == F.lit(source_name))
    ).select(
        F.col("feature_index").alias("feature"),
        F.col("quantiles").cast("array<double>").alias("bins"),
    ).distinct()
    if check:
        clashes = part.groupBy("feature").count().where("count > 1").limit(20).collect()
        if clashes:
            names = sorted(r["feature"] for r in clashes)
            raise EdgeConflictError(f"conflicting stored edges for {names} in ({ds}, {source_name})")
    return part


def scan_prompts(prompts: DataFrame, input_col: str = "input_dimension") -> DataFrame:
    """The request id and prompt-input column, exactly as stored."""
    return prompts.select("prompt_id", input_col)


def scan_text_lines(corpus: DataFrame, split: str) -> DataFrame:
    """Non-NULL lines of one split with one trailing carriage return removed.

    Blank and repeated lines stay. Positions in (doc_id, line_no) order are added by
    `quillspark.operators.ordering.with_position`.
    """
    text = F.regexp_replace(F.col("text"), r"\r\z", "")
    return corpus.where((F.col("split") == F.lit(split)) & F.col("text").isNotNull()).select(
        "doc_id", "line_no", text.alias("text")
    )
