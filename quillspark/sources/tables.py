"""Declared schemas of the input tables and readers that never infer a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURE_SNAPSHOTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("features", T.StringType()),
    T.StructField("ds", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("etl_time", T.TimestampNTZType()),
])

QUANTILE_EDGES = T.StructType([
    T.StructField("feature_index", T.StringType()),
    T.StructField("quantiles", T.ArrayType(T.FloatType())),
    T.StructField("ds", T.LongType()),
    T.StructField("source_name", T.StringType()),
])

PSI_REPORTS = T.StructType([
    T.StructField("feature_index", T.StringType()),
    T.StructField("psi_between", T.StringType()),
    T.StructField("psi_score", T.DoubleType()),
    T.StructField("ds", T.LongType()),
    T.StructField("source", T.StringType()),
])

KV_SAMPLES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("libsvm_feature", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("test_type", T.StringType()),
    T.StructField("sample_set", T.StringType()),
    T.StructField("ds", T.LongType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("test_type", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ds", T.StringType()),
])

PROMPT_INPUTS = T.StructType([
    T.StructField("prompt_id", T.LongType()),
    T.StructField("input_dimension", T.StringType()),
    T.StructField("ds", T.LongType()),
])

CHAT_CALL_LOG = T.StructType([
    T.StructField("prompt_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("called_at", T.TimestampNTZType()),
])

TEXT_CORPUS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("split", T.StringType()),
])

TOKEN_VOCAB = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("token_id", T.IntegerType()),
])

SCHEMAS = {
    "feature_snapshots": FEATURE_SNAPSHOTS,
    "quantile_edges": QUANTILE_EDGES,
    "psi_reports": PSI_REPORTS,
    "kv_samples": KV_SAMPLES,
    "model_scores": MODEL_SCORES,
    "prompt_inputs": PROMPT_INPUTS,
    "chat_call_log": CHAT_CALL_LOG,
    "text_corpus": TEXT_CORPUS,
    "token_vocab": TOKEN_VOCAB,
}


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores over all of them.

    A table stored as one file with one row group is read by a single task, and everything up
    to the first shuffle (parsing, exploding) would run on one core. Large inputs split into many
    tasks already and are returned unchanged. Filters and column pruning still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_small_input(df) if spread else df
