"""Streaming reads of the input tables: a table's Parquet files arrive beside or inside its folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillspark.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream what is named `<name>*.parquet` in `tables_dir`, files or folders of files, with the table's schema.

    The folders may be partitioned: without a base path, a stream does not read columns off the names of folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", tables_dir)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir}/{name}*.parquet")
