"""SimHash fingerprints of documents, and the groups that nearly equal fingerprints form.

Two fingerprints that differ in at most two of 64 bits agree on one of three blocks of bits. Each
fingerprint therefore goes to three trees, one for each block's value, and no pair is missed. A tree
is a BK-tree: a node's children are keyed by their Hamming distance to it, so a search for everything
within a radius of a fingerprint follows only the edges within that radius of its own distance. Trees
are built where Spark sends their fingerprints, not on the driver; a value that very many
fingerprints share is cut into parts, with a tree for each pair of parts, so that none grows with
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.components import connected_components, stored
from quillspark.llm.hash_groups import group_starts

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
# First bit and number of bits of each block; one more than RADIUS.
BLOCKS = ((0, 21), (21, 21), (42, 22))
# Fingerprints in one part of a block value's tree, and about as many in the trees built at once.
TREE_SIZE = 1 << 14
# Shingles counted, and (query, node) pairs compared, at once.
AT_ONCE = 1 << 16
BITS = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: bit b is 1 if more than half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for at in range(0, n, AT_ONCE):
        spans = zip(starts[at : min(at + AT_ONCE, n)].tolist(), ends[at + size - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; a text without words, or none, has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), found], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def grow_trees(trees: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees of all fingerprints with the same tree number, grown level by level.

    Returns each fingerprint's root and its slot, parent * 65 + distance to the parent; roots have -1.
    """
    slots, roots = np.full(len(prints), -1), np.zeros(len(prints), np.int64)
    waiting, keys = np.arange(len(prints)), trees
    while len(waiting):
        order = np.argsort(keys, kind="stable")
        waiting, keys = waiting[order], keys[order]
        starts = group_starts(keys)
        nodes = np.repeat(waiting[starts], np.diff(np.r_[starts, len(keys)]))
        if len(waiting) < len(prints):
            slots[waiting[starts]] = keys[starts]
        else:
            roots[waiting] = nodes
        left = np.ones(len(waiting), bool)
        left[starts] = False
        waiting, nodes = waiting[left], nodes[left]
        keys = nodes * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[nodes])
    return roots, slots


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gives a[i] and b[i], and all that are already labelled like them, the least of their labels."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def near_groups(trees: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the least index that it reaches by steps of at most `radius` bits in its tree."""
    roots, slots = grow_trees(trees, prints)
    children = np.argsort(slots, kind="stable")
    ordered = slots[children]
    labels = np.arange(len(prints))
    open_ = [(np.arange(len(prints)), roots)]
    while open_:
        query, node = open_.pop()
        if len(query) > AT_ONCE:
            open_ += [(query[AT_ONCE:], node[AT_ONCE:]), (query[:AT_ONCE], node[:AT_ONCE])]
            continue
        distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = (distance <= radius) & (query != node)
        labels = join_labels(labels, query[near], node[near])
        low = np.searchsorted(ordered, node * (BITS + 1) + np.maximum(distance - radius, 0))
        high = np.searchsorted(ordered, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
        size = high - low
        if size.any():
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            open_.append((np.repeat(query, size), children[np.repeat(low, size) + place]))
    return labels


def near_links(prints: DataFrame) -> DataFrame:
    """Links (doc_id, other) that join all fingerprints within RADIUS bits, directly or over others.

    `prints` is a stored table with one row (fingerprint, doc_id) for each fingerprint.
    """
    block = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << bits) - 1)).alias("value"))
        for i, (at, bits) in enumerate(BLOCKS)
    ]
    dealt = prints.select("*", F.inline(F.array(*block)))
    parts = F.ceil(F.col("count") / TREE_SIZE).alias("parts")
    crowded = dealt.groupBy("block", "value").count().where(F.col("count") > TREE_SIZE).select("block", "value", parts)
    dealt = dealt.join(crowded, ["block", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    tree = F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other"))
    shards = 1 + len(BLOCKS) * prints.count() // TREE_SIZE

    def link(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        labels = near_groups(table.column("tree").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64))
        linked = labels != np.arange(len(labels))
        return pa.table({"doc_id": docs[linked], "other": docs[labels[linked]]})

    dealt = dealt.select("doc_id", "fingerprint", tree.alias("tree")).withColumn("shard", F.pmod("tree", F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(link, "doc_id bigint, other bigint")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint and group.

    `docs` has doc_id (bigint) and text; other columns are ignored. The result has doc_id, fingerprint
    (16 hex digits) and component_id, the smallest doc_id that can be reached over fingerprints that
    differ in at most two bits, itself included. Texts without words, or null, share fingerprint 0.
    Repeated rows stay repeated. A row without doc_id keeps its fingerprint, but joins no group: its component_id is null.
    """
    found = stored(fingerprints(docs))
    prints = stored(found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = prints.join(connected_components(near_links(prints)), "doc_id", "left")
    groups = groups.select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return found.join(groups, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
