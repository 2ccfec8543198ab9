"""Ranks all documents for each benchmark item by the words they share.

A document's score sums, over the item's words, the word's weight (higher for rarer words) times a
factor that rises with its occurrences and falls with the document's length. Documents of a block are
grouped by their mask, the set of the item's words that they hold, which comes from bitmaps of each
word's documents. A mask limits what its documents can score. Masks are evaluated from the highest
limit down, and the search ends when no mask left can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.hash_groups import group_starts
from quillspark.llm.word_hashes import PUNCTUATION, byte_table, hash_words, slices
from quillspark.session import scratch_path

TOP = 10
TERMS = byte_table(PUNCTUATION, fold_case=True)
# Characters of item texts that one pass over the documents serves; more items take more passes.
PASS_CHARS = 2_000_000
# Words times documents of the table of occurrences that is held at once.
CELLS = 1 << 24
# Results of a pass are first ranked in so many parts an item.
PARTS = 64


class Postings(NamedTuple):
    """Occurrences of wanted terms: row i says that document doc[i] of the block has term[i] count[i] times."""

    ids: np.ndarray
    lengths: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray


def postings(batches: Iterator[pa.RecordBatch], terms: np.ndarray, docs_at_once: int) -> Iterator[Postings]:
    """The occurrences of `terms` (sorted hashes) in blocks of about `docs_at_once` documents."""
    held: list[Postings] = []
    n = 0
    for batch in slices(batches):
        words = hash_words(batch.column("text"), TERMS)
        place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        known = terms[place] == words.hashes
        pairs, count = np.unique(words.text_index()[known] * len(terms) + place[known], return_counts=True)
        held.append(Postings(batch.column("doc_id").to_numpy(), np.diff(words.bounds), pairs // len(terms) + n, pairs % len(terms), count))
        n += batch.num_rows
        if n >= docs_at_once:
            yield Postings(*map(np.concatenate, zip(*held, strict=True)))
            held, n = [], 0
    if held:
        yield Postings(*map(np.concatenate, zip(*held, strict=True)))


def term_statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and for each of `terms` the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, np.int64)
        for found in postings(batches, terms, 1):
            totals[:-2] += np.bincount(found.term, minlength=len(terms))
            totals[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"term": used.astype(np.int32), "n": totals[used]})

    totals = np.zeros(len(terms) + 2, np.int64)
    rows = docs.mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def mask_groups(present: np.ndarray) -> np.ndarray:
    """Numbers the distinct columns of a (terms, documents) table of booleans; equal columns get equal numbers."""
    bits = np.packbits(present, axis=0)
    padded = np.zeros((-(-max(1, len(bits)) // 8) * 8, present.shape[1]), np.uint8)
    padded[: len(bits)] = bits
    words = np.ascontiguousarray(padded.T).view(np.uint64).T
    numbered = (np.unique(w, return_inverse=True)[1] for w in words)
    return reduce(lambda a, b: np.unique(a * present.shape[1] + b, return_inverse=True)[1], numbered)


def best_of_block(
    counts: np.ndarray, weights: np.ndarray, spread: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int = TOP
) -> tuple[np.ndarray, np.ndarray]:
    """The `top` (scores, ids) of `best` and the block's documents, highest first, then by id.

    `counts` holds the occurrences of each of the item's words (rows) in each document (columns),
    `weights` the words' weights, `spread` the documents' length factors.
    """
    present = counts > 0
    group = mask_groups(present)
    order = np.argsort(group, kind="stable")
    starts = group_starts(group[order])
    most, shortest = counts.max(axis=1)[:, None].astype(np.float64), np.minimum.reduceat(spread[order], starts)
    # The limit leaves out the rounding down, so one is more than enough for errors of the doubles.
    factor = np.divide(1e6 * most, most + 0.008 * shortest, where=most > 0, out=np.zeros((len(counts), len(starts))))
    limit = (weights[:, None] * factor * present[:, order[starts]]).sum(axis=0) + 1
    limit[~present[:, order[starts]].any(axis=0)] = 0
    ranked = np.argsort(-limit, kind="stable")
    sizes = np.diff(np.r_[starts, len(order)])
    at, step = 0, 16
    while at < len(ranked):
        least = best[0][top - 1] if len(best[0]) >= top else 1
        now = ranked[at : at + step]
        now = now[limit[now] >= least]
        if not len(now):
            break
        place = np.arange(sizes[now].sum()) - np.repeat(np.cumsum(sizes[now]) - sizes[now], sizes[now])
        docs = order[np.repeat(starts[now], sizes[now]) + place]
        count = counts[:, docs].astype(np.int64)
        scores = (weights[:, None] * (1_000_000_000 * count // (1000 * count + 8 * spread[docs]))).sum(axis=0)
        scores, found = np.r_[best[0], scores], np.r_[best[1], ids[docs]]
        first = np.lexsort((found, -scores))[:top]
        first = first[scores[first] > 0]
        best = scores[first], found[first]
        at, step = at + step, 2 * step
    return best


def search_pass(docs: DataFrame, items: pa.Table, item_type: str, top: int) -> DataFrame:
    """(item, item_id, doc_id, score) of each item's best documents; `item` is the row number in `items`."""
    words = hash_words(items.column("text").combine_chunks(), TERMS)
    terms, index = np.unique(words.hashes, return_inverse=True)
    own = [np.unique(index[a:b], return_counts=True) for a, b in pairwise(words.bounds.tolist())]
    schema = f"item int, item_id {item_type}, doc_id bigint, score bigint"
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    n_docs, n_terms, holding = term_statistics(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    ids = items.column("item_id").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
        for found in postings(batches, terms, 1 + CELLS // len(terms)):
            counts = np.zeros((len(terms), len(found.ids)), np.int32)
            counts[found.term, found.doc] = found.count
            spread = 100 - 75 + 75 * found.lengths * n_docs // max(1, n_terms)
            for i, (rows, repeats) in enumerate(own):
                if len(rows):
                    best[i] = best_of_block(counts[rows], weight[rows] * repeats, spread, found.ids, best[i], top)
        item = np.repeat(np.arange(len(own), dtype=np.int32), [len(scores) for scores, _ in best])
        scores, docs_found = (np.concatenate(x) for x in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(item)), pa.array(docs_found), pa.array(scores)], names=["item", "item_id", "doc_id", "score"])

    return docs.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, pass_chars: int = PASS_CHARS) -> DataFrame:
    """The `top` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    `docs` has doc_id (bigint) and text, `items` has item_id and text; other columns are ignored. Equal
    scores rank by doc_id; documents that score nothing are left out, so an item without words, or null,
    has no rows. Rows without doc_id are no documents and count in no statistic; a repeated row counts,
    and is ranked, each time. Items that are equal in id and text count once; an id with several texts has a ranking for each.
    Items are served in passes over the documents, each for a bounded part of them.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select("item_id", "text").distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars
    path, item_type = scratch_path(docs.sparkSession, "ranked"), items.schema["item_id"].dataType.simpleString()
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        found = search_pass(docs, part, item_type, top).withColumn("part", F.spark_partition_id() % PARTS)
        for group in (["item", "part"], ["item"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(f"item_id {item_type}, rank int, doc_id bigint, score bigint").parquet(path)


def lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
