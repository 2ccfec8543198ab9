"""Removes lines that many sites share: licences, menus, notices.

One aggregation gives every line hash a HyperLogLog sketch of the sites it occurs on. Sketches
merge on the map side, so a line on a million pages of a site costs one row a task. The few lines
whose estimate comes near the limit get an exact count. In it copies of a document count as one, so
that the text of a page which many sites copied is not taken for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.components import stored
from quillspark.llm.ngram_join import similar_documents

MIN_SITES = 10
# 2**10 registers: a relative standard error of about 3 %.
SKETCH_BITS = 10
# Standard errors below the limit from which sites are counted exactly.
MARGIN = 4
# Near copies have most lines in common. Documents with less than this share of widespread lines are not searched for them.
COPIED_SHARE = 0.1


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the non-blank lines that occur on at least `min_sites` different sites.

    `docs` has doc_id, text and source; lines end at a line feed and count without the spaces around
    them. Null texts have no lines, and rows without a source count for no site. Of equal and
    nearly equal documents only the one with the smallest doc_id counts.
    """
    docs = docs.where("source is not null")
    lines = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.length("text").alias("size"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.trim("line") != "").withColumn("line_hash", _line_hash(F.col("line")))
    sites = lines.groupBy("line_hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites"))
    low = min_sites * (1 - MARGIN * 1.04 / 2 ** (SKETCH_BITS / 2))
    widespread = stored(sites.where(F.col("sites") >= F.lit(low).cast("bigint")).select("line_hash"))
    held = stored(lines.join(widespread, "line_hash", "left_semi").select("line_hash", "doc_id", "source", "text_hash", "size", F.length("line").alias("chars")))

    copied = held.groupBy("doc_id").agg(F.sum("chars").alias("chars"), F.max("size").alias("size")).where(F.col("chars") >= COPIED_SHARE * F.col("size"))
    groups = similar_documents(docs.join(stored(copied.select("doc_id")), "doc_id", "left_semi")).select("doc_id", "component_id")
    document = F.coalesce("component_id", "text_hash").alias("document")
    first = held.join(groups, "doc_id", "left").groupBy("line_hash", document).agg(F.min(F.struct("doc_id", "source")).alias("first"))
    return first.select("line_hash", "first.source").distinct().groupBy("line_hash").count().where(F.col("count") >= min_sites).select("line_hash")


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Documents without the lines that at least `min_sites` sites share.

    `docs` has doc_id (bigint), text and source. Shared lines go whatever their share of a document,
    so a page of nothing else becomes empty. The result has doc_id, text, n_lines
    (non-blank ones) and n_removed. Null and empty texts stay; repeated rows stay repeated.
    """
    shared = stored(shared_lines(docs, min_sites))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.trim("line") != "")
    lines = lines.select("doc_id", "place", _line_hash(F.col("line")).alias("line_hash"))
    removed = lines.join(shared, "line_hash", "left_semi").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda x, i: ~F.array_contains("places", i))
    n_lines = F.size(F.filter(parts, lambda x: F.trim(x) != ""))
    return docs.select("doc_id", "text").join(removed, "doc_id", "left").select(
        "doc_id", F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("bigint").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("bigint").alias("n_removed"),
    )


def line_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    return remove_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
