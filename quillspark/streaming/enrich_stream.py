"""Streaming chat enrichment: prompts are answered as they are queued, each exactly once.

Each micro-batch is enriched and written to its own epoch folder of a response store, replacing
that folder if the epoch is replayed after a failure. Reading the store keeps, per `prompt_id`,
the row of the latest epoch, so the stored result is keyed by `prompt_id` whatever the batch
boundaries or restarts. The streaming checkpoint records which input files are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.operators.enrich import RecordedTransport, Transport, enrich
from quillspark.plans.chat import requests_of
from quillspark.plans.common import table
from quillspark.session import scratch_path
from quillspark.sources.sinks import RESPONSE_SCHEMA
from quillspark.streaming.sources import stream_table


def start_enrich_stream(
    spark: SparkSession, prompts_dir: str, transport: Transport, store_path: str, checkpoint: str
):
    prompts = stream_table(spark, prompts_dir, "prompt_inputs")

    def answer(batch: DataFrame, epoch: int) -> None:
        # A replayed epoch finds the answers that it had already.
        result = enrich(requests_of(batch), transport, store_path=f"{checkpoint}-answers/epoch={epoch:09d}").responses
        result.select([f.name for f in RESPONSE_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{store_path}/epoch={epoch:09d}"
        )

    return (
        prompts.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(answer)
        .trigger(availableNow=True)
        .start()
    )


def read_enrich_store(spark: SparkSession, store_path: str) -> DataFrame:
    """One row per prompt: the answer of the latest epoch that holds it."""
    schema = T.StructType([*RESPONSE_SCHEMA.fields, T.StructField("epoch", T.LongType())])
    rows = spark.read.schema(schema).parquet(store_path)
    latest = Window.partitionBy("prompt_id").orderBy(F.desc("epoch"))
    return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "epoch")


def llm_enrich_stream(
    spark: SparkSession,
    tables_dir: str,
    transport: Transport | None = None,
    state_path: str | None = None,
    stream_dir: str | None = None,
) -> DataFrame:
    """Run (or resume) the streaming enrichment over the queued prompts; return the store."""
    base = state_path or scratch_path(spark, "enrich_stream")
    transport = transport or RecordedTransport(table(spark, tables_dir, "chat_call_log"))
    query = start_enrich_stream(spark, stream_dir or tables_dir, transport, f"{base}/store", f"{base}/checkpoint")
    query.awaitTermination()
    return read_enrich_store(spark, f"{base}/store")
