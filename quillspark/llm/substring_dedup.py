"""Removes passages that an earlier document already has.

Every document's words are cut into non-overlapping blocks, the anchors. A repeat of `window`
words holds a whole anchor of the earlier document wherever it starts, so probing the anchors
with every rolling block finds all repeats. Hits are then extended: the windows around them are
compared in full length, and windows that overlap join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.hash_groups import places_of
from quillspark.llm.word_hashes import WHITE_SPACE, byte_table, hash_words, slices, window_hashes

WINDOW_WORDS = 13
WORDS = byte_table(WHITE_SPACE)
# Documents whose repeated places are gathered in one task at once.
GATHERED_DOCS = 10_000
RESULT = "doc_id bigint, text string, n_words bigint, n_removed bigint"


def spread(flags: np.ndarray, places: np.ndarray, before: int, after: int) -> None:
    """Sets the flags from `before` ahead of each place to `after` behind it."""
    for shift in range(-before, after + 1):
        at = places + shift
        flags[at[(at >= 0) & (at < len(flags))]] = True


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words of any `window`-word passage that a smaller doc_id has too.

    `docs` has doc_id (bigint) and text; words are runs of characters other than ASCII white space. The
    result has doc_id, text (the kept words joined by one space), n_words and n_removed. Passages
    are compared as they stand in the input, not in what other removals leave. A null or empty
    text has no words and gives an empty text; a text shorter than the window is kept whole; a
    row without doc_id is kept whole and compared with nothing; repeated rows give repeated rows.
    """
    block = (window + 1) // 2
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), WORDS)
            h, first = window_hashes(words, block)
            ids = batch.column("doc_id").to_numpy()[words.text_index()]
            yield h, ids[first], words.place()[first].astype(np.int32)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), WORDS)
            h, first = window_hashes(words, window)
            near = np.zeros(len(words.hashes), bool)
            for i, hits in enumerate(batch.column("hits").to_pylist()):
                own = near[words.bounds[i] : words.bounds[i + 1]]
                spread(own, np.frombuffer(hits, np.int32), window - block, 0)
            kept = near[first]
            ids = batch.column("doc_id").to_numpy()[words.text_index()]
            yield h[kept], ids[first[kept]], words.place()[first[kept]].astype(np.int32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), WORDS)
            texts, removed = [], []
            for i, hits in enumerate(batch.column("hits").to_pylist()):
                a, b = words.bounds[i], words.bounds[i + 1]
                gone = np.zeros(b - a, bool)
                if hits:
                    spread(gone, np.frombuffer(hits, np.int32), 0, window - 1)
                kept = np.flatnonzero(~gone) + a
                body = words.data[words.start[a] : words.end[b - 1]].tobytes() if b > a else b""
                at = words.start[a] if b > a else 0
                spans = zip((words.start[kept] - at).tolist(), (words.end[kept] - at).tolist(), strict=True)
                texts.append(b" ".join([body[s:e] for s, e in spans]))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    # Both joins read `known` alike, so Spark shuffles the texts once and reuses the exchange.
    def with_hits(places: DataFrame, how: str) -> DataFrame:
        return known.join(places, "doc_id", how).select("doc_id", "text", F.col("places").alias("hits"))

    ranges = 1 + known.count() // GATHERED_DOCS
    repeated = places_of(with_hits(places_of(known, blocks, ranges, anchor_every=block), "inner"), windows, ranges)
    unknown = docs.where("doc_id is null").withColumn("hits", F.lit(None).cast("binary"))
    return with_hits(repeated, "left").unionByName(unknown).mapInArrow(cut, RESULT)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as word counts and the SHA-256 of the kept words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
