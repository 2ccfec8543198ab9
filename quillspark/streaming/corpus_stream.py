"""Streaming corpus preparation: lines are stored as documents arrive and packed from the store.

Each micro-batch of corpus lines is written to its own epoch folder (replaced if the epoch is
replayed). Blocks are cut from the stored lines with the batch packer, so they equal the batch
job's blocks for the same lines whatever the arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillspark.plans.common import table
from quillspark.plans.corpus import corpus_blocks
from quillspark.session import scratch_path
from quillspark.sources.tables import TEXT_CORPUS
from quillspark.streaming.sources import stream_table


def start_line_stream(spark: SparkSession, corpus_dir: str, store_path: str, checkpoint: str):
    lines = stream_table(spark, corpus_dir, "text_corpus")

    def keep(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store_path}/epoch={epoch:09d}")

    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(keep)
        .trigger(availableNow=True)
        .start()
    )


def corpus_stream_pack(
    spark: SparkSession, tables_dir: str, state_path: str | None = None, stream_dir: str | None = None
) -> DataFrame:
    """Ingest arriving corpus lines (resumable) and return the blocks of everything stored so far."""
    base = state_path or scratch_path(spark, "corpus_stream")
    query = start_line_stream(spark, stream_dir or tables_dir, f"{base}/lines", f"{base}/checkpoint")
    query.awaitTermination()
    stored = spark.read.schema(TEXT_CORPUS).parquet(f"{base}/lines").dropDuplicates(["doc_id", "line_no"])
    return corpus_blocks(stored, table(spark, tables_dir, "token_vocab"))
