"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.session import scratch_path


# Links that a task takes if there are more than all cores need.
TASK_LINKS = 100_000


def stored(df: DataFrame) -> DataFrame:
    """`df` as a table in the shared checkpoint folder.

    Spark knows the size of a stored table, so it joins a small one without shuffling the other side.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_link_tasks(df: DataFrame, links: int) -> DataFrame:
    """`df`, made from so many links by a shuffle, in no more tasks than these need."""
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-links // TASK_LINKS))
    return df.coalesce(tasks) if tasks < int(spark.conf.get("spark.sql.shuffle.partitions")) else df


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component) for every linked document but the least of each component, whose id names it.

    `links` has doc_id and other. Rounds of two steps turn the links into stars: first all greater
    neighbours of a node are linked to its least neighbour, then all smaller ones. Hubs are no
    burden, as a node's least neighbour comes from an aggregation that Spark starts before the shuffle.
    A small graph costs little: its links are stored as small tables, which are joined without a shuffle in few tasks.
    """
    up, down = F.greatest("doc_id", "other"), F.least("doc_id", "other")
    stars = stored(links.select(up.alias("node"), down.alias("less")).where("node <> less").distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "less").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("node").alias("doc_id"), F.col("less").alias("component"))
        state = now
        both = stars.unionByName(stars.select(F.col("less").alias("node"), F.col("node").alias("less")))
        least = both.groupBy("node").agg(F.least(F.min("less"), F.col("node")).alias("least"))
        least = in_link_tasks(least, now[0])
        large = both.join(least, "node").where("less > node").select(F.col("less").alias("node"), F.col("least").alias("less")).where("node <> less")
        large = stored(in_link_tasks(large.distinct(), now[0]))
        least = in_link_tasks(large.groupBy("node").agg(F.min("less").alias("least")), now[0])
        small = large.join(least, "node")
        stars = stored(in_link_tasks(
            small.select(F.col("less").alias("node"), F.col("least").alias("less"))
            .unionByName(small.select("node", F.col("least").alias("less"))).where("node <> less").distinct(), now[0]
        ))
