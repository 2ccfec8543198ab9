"""Corpus preparation for causal language-model training: tokenise lines and pack fixed-length blocks.

Tokens are maximal runs of characters other than space, tab, carriage return and line feed;
each maps to the id of the exactly equal vocabulary token, or the unknown id. Every line starts
with the begin-of-sequence id. Lines are numbered in (doc_id, line_no) order per split, every
`group_lines` consecutive lines form a pack group, and a group's ids are concatenated in order and
cut into blocks, dropping the remainder. Blocks depend only on the data, never on partitioning.

Text is turned into ids where it is read, so that only ids, one list a line, are ever stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.operators.ordering import with_position

# Token ids with a fixed meaning in the vocabulary table.
UNK_ID, BOS_ID, EOS_ID = 0, 1, 2
BLOCK_LEN = 32
GROUP_LINES = 1000
TOKEN_SPLIT = r"[ \t\r\n]+"
# Every task holds the whole vocabulary; a larger table than this is refused.
MAX_VOCABULARY = 5_000_000


def encode_texts(texts: pa.Array, vocabulary: dict[str, int]) -> pa.ListArray:
    """The ids of each text's tokens, begin id first; a null text counts as empty."""
    parts = pc.split_pattern_regex(texts.fill_null(""), TOKEN_SPLIT)
    words = parts.flatten().dictionary_encode()
    # Each distinct word of the batch is looked up once. Separators at either end leave empty words.
    ids = np.array([vocabulary.get(w, UNK_ID) if w else -1 for w in words.dictionary.to_pylist()] or [0], np.int32)
    ids = ids[words.indices.to_numpy()]
    token = ids >= 0
    line = pc.list_parent_indices(parts).to_numpy()[token]
    ends = np.cumsum(np.bincount(line, minlength=len(texts)) + 1)
    starts = np.r_[0, ends[:-1]] if len(ends) else ends
    encoded = np.full(ends[-1] if len(ends) else 0, BOS_ID, np.int32)
    inner = np.ones(len(encoded), bool)
    inner[starts] = False
    encoded[inner] = ids[token]
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(encoded))


def encode_lines(lines: DataFrame, vocabulary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`keys` and `input_ids` of every line; `text` is dropped.

    `vocabulary` has token and token_id. Raises if it holds more than `MAX_VOCABULARY` tokens.
    """
    known = vocabulary.select("token", "token_id").limit(MAX_VOCABULARY + 1).toArrow()
    if known.num_rows > MAX_VOCABULARY:
        raise ValueError(f"the vocabulary has more than {MAX_VOCABULARY} tokens")
    rows = lines.select(*keys, "text")
    ids = T.StructField("input_ids", T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = dict(zip(*(c.to_pylist() for c in known.columns), strict=True))
        for batch in batches:
            encoded = encode_texts(batch.column("text"), table)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], encoded], names=[*keys, "input_ids"])

    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields[:-1], ids]))


def _ones(length: Column) -> Column:
    return F.array_repeat(F.lit(1), length)


def tokenize_lines(lines: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = ("doc_id", "line_no")) -> DataFrame:
    """Per line: `input_ids` (begin id first) and an `attention_mask` of ones; the text is dropped."""
    return encode_lines(lines, vocabulary, keys).withColumn("attention_mask", _ones(F.size("input_ids")))


def line_positions(lines: DataFrame, split_col: str | None = "split") -> DataFrame:
    """Adds `position`, the 0-based line number in (doc_id, line_no) order of each split."""
    groups = [split_col] if split_col else []
    return with_position(lines, ["doc_id", "line_no"], groups, out_col="position")


def _blocks_of(ids: Column, block_len: int) -> Column:
    n_blocks = F.floor(F.size(ids) / block_len).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n_blocks - 1),
        lambda b: F.struct(b.alias("block_no"), F.slice(ids, b * block_len + 1, block_len).alias("input_ids")),
    )


def pack_blocks(
    positioned: DataFrame, group_cols: Sequence[str] = (), block_len: int = BLOCK_LEN, group_lines: int = GROUP_LINES
) -> DataFrame:
    """Blocks of `block_len` ids per pack group from encoded lines: `position` and `input_ids`.

    One shuffle brings a group's lines together. A group holds at most `group_lines` lines, so no
    task ever holds more than one bounded group at a time.
    """
    g = list(group_cols)
    group = F.floor(F.col("position") / group_lines).cast("bigint").alias("pack_group")
    lines = F.array_sort(F.collect_list(F.struct("position", "input_ids")))
    grouped = positioned.groupBy(*g, group).agg(F.flatten(F.transform(lines, lambda x: x["input_ids"])).alias("ids"))
    full = grouped.where(F.size("ids") >= block_len)
    blocks = full.select(*g, "pack_group", F.explode(_blocks_of(F.col("ids"), block_len)).alias("b"))
    return blocks.select(
        *g, "pack_group", F.col("b.block_no").cast("int").alias("block_no"), F.col("b.input_ids").alias("input_ids"),
        _ones(F.lit(block_len)).alias("attention_mask"),
    )


def with_labels(blocks: DataFrame) -> DataFrame:
    """Causal-LM labels: an unshifted, unmasked copy of `input_ids`."""
    return blocks.withColumn("labels", F.col("input_ids"))
