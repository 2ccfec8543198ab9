"""Folders of plain text files as lines in a fixed order, however Spark splits the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.session import bounded_broadcast

# A file's document number: the digits that its name begins with.
FILE_NUMBER = r"/([0-9]+)[^/]*$"
# What tells a line's place: its file, the piece of the file that one task reads, and a number that rises within a piece.
LINE_PLACE = ("number", "file", "piece", "row")


def read_text_lines(spark: SparkSession, folder: str, number_pattern: str = FILE_NUMBER) -> DataFrame:
    """Every line of every file below `folder`: `text` and the columns of `LINE_PLACE`.

    A line ends at a line feed, a carriage return or both together. `number` is the first group of
    `number_pattern` in the file's path, or null. Pieces and row numbers can differ between two reads
    of the same files, so store what is derived from one read before numbering its lines.
    """
    path = F.col("_metadata.file_path")
    return spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.regexp_extract(path, number_pattern, 1).try_cast("decimal(38,0)").alias("number"),
        path.alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )


def with_line_position(stored: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Adds `position`, the 0-based place of each line of its group by document number, file and line.

    `stored` is a stored table with the columns of `LINE_PLACE`. Files without a number come last, by path.
    Only one row per piece is sorted; lines are neither sorted nor shuffled.
    """
    piece = [*group_cols, "file", "piece"]
    pieces = stored.groupBy("number", *piece).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    order = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last("number"), "file", "piece")
    before = F.sum("lines").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("lines")
    offsets = pieces.select(*piece, (before - F.col("first")).alias("offset"))
    return stored.join(bounded_broadcast(offsets), piece).withColumn("position", F.col("offset") + F.col("row")).drop("offset")
