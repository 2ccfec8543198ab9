"""Partitioned tables that are known to the catalog by name, replaced one partition at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    """Within it an overwriting insert replaces only the partitions that it has rows for.

    `insertInto` follows the session's setting alone and would empty the whole table without it; a
    writer option of that name has no effect there.
    """
    before = spark.conf.get(OVERWRITE_MODE, None)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OVERWRITE_MODE)
        else:
            spark.conf.set(OVERWRITE_MODE, before)


def replace_partitions(rows: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Replace the partitions of the catalog table `table` that occur in `rows`; all others stay.

    Columns are matched by name. `rows` must not read the table itself: store it first.
    """
    spark = rows.sparkSession
    ordered = rows.select(*spark.table(table).columns).repartition(*partition_cols)
    with _only_written_partitions(spark):
        ordered.write.insertInto(table, overwrite=True)


def create_partitioned_table(rows: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Create the catalog table `table` from `rows`; a large partition is written by several tasks."""
    rows.hint("rebalance", *map(F.col, partition_cols)).write.partitionBy(*partition_cols).saveAsTable(table)
