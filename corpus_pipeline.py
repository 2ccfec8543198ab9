"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes (spark, docs, tables_dir) and returns a DataFrame;
all but the last return the columns of `documents`, so that any of them can be left out. Rows are
matched by doc_id: a row without one goes, and verbatim repeats of a row stay repeats until
near-duplicates are removed. Null and empty texts go in the first stage, as they are in no language.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.benchmark_overlap import mark_benchmark_words, remove_marked
from quillspark.llm.components import stored
from quillspark.llm.language_id import UNKNOWN, fit_languages, identify_language
from quillspark.llm.line_boilerplate import remove_shared_lines
from quillspark.llm.ngram_join import similar_documents
from quillspark.llm.sequence_packing import pack_sequences, token_lengths
from quillspark.llm.token_records import tokenizer_definition
from quillspark.session import scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Language scores below this are no language: tables, code, noise.
LEAST_LANGUAGE_SCORE = 0.4
BATCH_ROWS = 500
# Documents that consist of benchmark passages beyond this share go; others lose the passages.
MAX_BENCHMARK_SHARE = 0.5


def in_small_batches(stage: Stage) -> Stage:
    """The stage with texts going to Python in batches of BATCH_ROWS rows, which the session keeps.

    Spark's usual ten thousand whole documents at once take tens of megabytes, several times over, in every task.
    """

    @wraps(stage)
    def set_up(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables_dir)

    return set_up


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of `texts` (doc_id, text) with the other columns of `docs`, and n_chars to match."""
    others = docs.select("doc_id", "lang", "source").dropDuplicates(["doc_id"])
    return texts.join(others, "doc_id").withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters or in no known language; `lang` becomes the predicted one."""
    found = identify_language(docs.where("doc_id is not null"), fit_languages(docs), ("doc_id", "text", "source", "n_chars"))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


@in_small_batches
def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes the lines that many sites share; every document stays."""
    return _with_text(docs, remove_shared_lines(docs).select("doc_id", "text"))


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    kept = stored(similar_documents(docs).where("component_id = doc_id").select("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


@in_small_batches
def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages of the benchmark, and documents that are mostly such passages."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _with_text(docs, remove_marked(mark_benchmark_words(docs, items), MAX_BENCHMARK_SHARE))


@in_small_batches
def pack_training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assigns every document to training sequences of 2,048 tokens."""
    return pack_sequences(token_lengths(docs, tokenizer_definition()))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is stored and read again."""
    folder = scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
