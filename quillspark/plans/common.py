"""Shared defaults and small helpers for the table-level jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quillspark.sources.tables import read_table

log = logging.getLogger("quillspark")

# Default job parameters: the base month and source of a drift report, and the comparison range
# (start month and length in months, inclusive of both ends).
DEFAULT_DS = 202401
DEFAULT_SOURCE = "app"
DEFAULT_DS_START = 202304
DEFAULT_DS_LEN = 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named input table read with its declared schema."""
    return read_table(spark, tables_dir, name)
