"""Corpus jobs: training and evaluation text to token blocks for causal language-model training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import corpus as C
from quillspark.plans.common import table
from quillspark.session import checkpointed, scratch_path
from quillspark.sources.scans import scan_text_lines as _scan_lines
from quillspark.sources.text_files import FILE_NUMBER, LINE_PLACE, read_text_lines, with_line_position

SPLITS = ("train", "eval")
LINE_KEYS = ("doc_id", "line_no")


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_corpus")


def _vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "token_vocab")


def corpus_lines(corpus: DataFrame) -> DataFrame:
    """Non-NULL lines of both splits, one trailing carriage return removed, with `split`."""
    text = F.regexp_replace(F.col("text"), r"\r\z", "")
    return corpus.where(F.col("text").isNotNull() & F.col("split").isin(*SPLITS)).select(
        "split", "doc_id", "line_no", text.alias("text")
    )


def scan_text_lines(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Lines of one split with their 0-based position in (doc_id, line_no) order."""
    lines = _scan_lines(_corpus(spark, tables_dir), split)
    return C.line_positions(lines, split_col=None).select("doc_id", "line_no", "position", "text")


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every non-NULL line (both splits), begin id first."""
    lines = corpus_lines(_corpus(spark, tables_dir))
    return C.tokenize_lines(lines, _vocab(spark, tables_dir))


def pack_token_blocks(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Blocks of 32 ids per pack group of one split."""
    lines = _scan_lines(_corpus(spark, tables_dir), split)
    encoded = C.encode_lines(lines, _vocab(spark, tables_dir), LINE_KEYS)
    return C.pack_blocks(C.line_positions(encoded, split_col=None))


def causal_lm_labels(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Packed blocks of one split with labels equal to their input ids."""
    blocks = pack_token_blocks(spark, tables_dir, split)
    return C.with_labels(blocks).select("pack_group", "block_no", "input_ids", "labels")


def corpus_blocks(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Blocks of both splits, each split packed on its own."""
    encoded = C.encode_lines(corpus_lines(corpus), vocabulary, ("split", *LINE_KEYS))
    return C.with_labels(C.pack_blocks(C.line_positions(encoded), ("split",)))


def _stored_blocks(blocks: DataFrame, out: str) -> DataFrame:
    """Write blocks to one folder per split and return them as stored."""
    blocks.write.mode("overwrite").partitionBy("split").parquet(out)
    return blocks.sparkSession.read.schema(
        "pack_group bigint, block_no int, input_ids array<int>, attention_mask array<int>, "
        "labels array<int>, split string"
    ).parquet(out).select("split", "pack_group", "block_no", "input_ids", "attention_mask", "labels")


def corpus_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Tokenise and pack both splits; blocks are written to `<out>/split=train` and `<out>/split=eval`.

    Returns the stored blocks.
    """
    blocks = corpus_blocks(_corpus(spark, tables_dir), _vocab(spark, tables_dir))
    return _stored_blocks(blocks, out_path or scratch_path(spark, "corpus_blocks"))


def corpus_folder_job(
    spark: SparkSession, folders: dict[str, str], vocabulary: DataFrame, out_path: str | None = None, number_pattern: str = FILE_NUMBER
) -> DataFrame:
    """Token blocks of folders of plain text files, one folder for each split (`train`, `eval`, ...).

    Lines are ordered by the number in their file's name (see `read_text_lines`), then by their place
    in the file; blank lines count. The files are read once, into ids that are stored as lines before
    they are numbered. Blocks are written to `<out>/split=<name>` and returned as stored.
    """
    read = [read_text_lines(spark, folder, number_pattern).withColumn("split", F.lit(split)) for split, folder in folders.items()]
    encoded = [C.encode_lines(lines, vocabulary, ("split", *LINE_PLACE)) for lines in read]
    lines = with_line_position(checkpointed(reduce(DataFrame.unionByName, encoded)), ("split",))
    return _stored_blocks(C.with_labels(C.pack_blocks(lines, ("split",))), out_path or scratch_path(spark, "corpus_blocks"))


def corpus_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: lines, NULL lines, tokens, unknown tokens, pack groups, blocks and dropped tokens."""
    corpus = _corpus(spark, tables_dir)
    vocab = _vocab(spark, tables_dir)
    lines = corpus_lines(corpus)
    per_line = C.tokenize_lines(lines, vocab, keys=("split", "doc_id", "line_no"))
    tokens = per_line.groupBy("split").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size("input_ids")).cast("bigint").alias("tokens"),
        F.sum(F.size(F.filter("input_ids", lambda x: x == C.UNK_ID))).cast("bigint").alias("unknown"),
        F.ceil(F.count(F.lit(1)) / C.GROUP_LINES).cast("bigint").alias("groups"),
    )
    nulls = corpus.where(F.col("split").isin(*SPLITS)).groupBy("split").agg(
        F.count_if(F.col("text").isNull()).alias("null_lines")
    )
    blocks = corpus_blocks(corpus, vocab).groupBy("split").agg(F.count(F.lit(1)).alias("blocks"))
    out = nulls.join(tokens, "split", "left").join(blocks, "split", "left")
    return out.select(
        "split",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("null_lines").cast("bigint"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
        F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
        F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"),
        (F.coalesce("tokens", F.lit(0)) - F.lit(C.BLOCK_LEN) * F.coalesce("blocks", F.lit(0))).cast("bigint").alias("dropped"),
    )
