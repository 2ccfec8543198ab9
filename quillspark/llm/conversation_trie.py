"""The trie of conversation prefixes: which conversations begin alike, and what storing that once saves.

Conversations of a family start with the first turns of the family's base conversation. A prefix is known by
a product of hashes: every turn is an element of a monoid, and the product of a base's head and a
conversation's own later turns is that of the rebuilt conversation, whose texts are never put together.
Equal products make one node, and a node stands only if all of its prefixes also agree on their parent
and on the stored reference of their last turn.

Sums over subtrees need no walk through the levels. The conversation with the smallest id in a node
also has the smallest in one node below it, so it owns a chain of nodes down to its end. Chains hang on
nodes of other chains, and their totals move up one chain, not one level, at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.components import stored

# Conversations whose ids differ only in the remainder by FAMILY have the one with remainder 0 as their base.
FAMILY = 5
# A conversation takes 0 to HEADS - 1 turns of its base.
HEADS = 9
PRIME = (1 << 127) - 1
BASE = 0x1E3779B97F4A7C15F39CC0605CEDC835
ROWS = 10_000
# 2**ID_BITS ids at most are joined to one text before it is hashed.
ID_BITS = 12

Product = tuple[int, int]
UNIT: Product = (1, 0)


def combine(left: Product, right: Product) -> Product:
    """The product of two sequences of turns that follow each other; it is associative, and UNIT is its unit."""
    return left[0] * right[0] % PRIME, (left[1] * right[0] + right[1]) % PRIME


def rebuilt_prefixes(turns: Iterable[tuple[int, bytes, int]], base: int, family: int = FAMILY, heads: int = HEADS) -> Iterator[tuple]:
    """All prefixes of the rebuilt conversations, each as (conv_id, depth, node, parent, turn, size, last).

    `turns` are (conv_id, turn reference, size) in order. Only the first turns of one base are kept in memory.
    """
    for first, members in groupby(turns, lambda turn: turn[0] - turn[0] % family):
        head: list[tuple[Product, bytes, int]] = []
        for conv, own in groupby(members, itemgetter(0)):
            taken = 0 if conv == first else crc32(str(conv).encode()) % heads
            start = head[:taken]
            before = start[-1][0] if start else UNIT

            def later(own=islice(own, taken, None), before=before) -> Iterator[tuple[Product, bytes, int]]:
                suffix = UNIT
                for _, turn, size in own:
                    suffix = combine(suffix, (base, int.from_bytes(turn, "big") % PRIME))
                    yield combine(before, suffix), turn, size

            parent, held = None, (UNIT, None, 0)
            depth = 0
            for prefix in chain(start, later()):
                node = held[0][1].to_bytes(16, "big")
                yield conv, depth, node, parent, *held[1:], False
                parent, held, depth = node, prefix, depth + 1
                if conv == first and depth < heads:
                    head.append(prefix)
            yield conv, depth, held[0][1].to_bytes(16, "big"), parent, *held[1:], True


def prefixes(turns: DataFrame, base: int) -> DataFrame:
    """One row for each prefix of each rebuilt conversation; see `rebuilt_prefixes`."""
    schema = "conv_id bigint, depth bigint, node binary, parent binary, turn binary, size bigint, last boolean"
    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
    names = ("conv_id", "depth", "node", "parent", "turn", "size", "last")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        for found in batched(rebuilt_prefixes(rows, base), ROWS):
            columns = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    reference = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 32))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), reference.alias("reference"), F.octet_length(text).cast("bigint").alias("size"),
        F.col("turn").alias("place"), role.alias("speaker"), F.substring(text, 1, 16).alias("start"),
    )
    ordered = rows.repartition(F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))).sortWithinPartitions("conv_id", "place", "speaker", "start", "reference")
    return ordered.select("conv_id", "reference", "size").mapInArrow(rebuild, schema)


def trie_nodes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prefixes and their nodes (depth, node, parent, turn, size, conv_id, n_convs), both stored.

    Different prefixes with the same product would give a node two parents or last turns. Then all
    products are formed anew with another base.
    """
    base = BASE
    while True:
        rows = stored(prefixes(turns, base))
        nodes = stored(rows.groupBy("depth", "node", "parent", "turn", "size").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
        if nodes.groupBy("depth", "node").count().where("count > 1").isEmpty():
            return rows, nodes
        base += 2


def hashed_ends(rows: DataFrame) -> DataFrame:
    """(depth, node, ends_sha256): the hash of the ascending ids of the conversations that end at a node.

    Ids are joined in parts of bounded length. The parts of one node pass through one task, as the hash
    asks for, but one after the other.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = rows.where("last").groupBy("depth", "node", F.shiftright("conv_id", ID_BITS).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)

        def hashed() -> Iterator[tuple[int, bytes, str]]:
            for (depth, node), own in groupby(found, itemgetter(0, 1)):
                total = hashlib.sha256(next(own)[2].encode())
                for _, _, more in own:
                    total.update(b"," + more.encode())
                yield depth, node, total.hexdigest()

        for some in batched(hashed(), ROWS):
            depth, node, ends = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(node, pa.binary()), pa.array(ends)], names=["depth", "node", "ends_sha256"])

    ordered = parts.repartition("depth", "node").sortWithinPartitions("depth", "node", "part").select("depth", "node", "ids")
    return ordered.mapInArrow(digest, "depth bigint, node binary, ends_sha256 string")


def _sums(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def totals_of_hanging_chains(chains: DataFrame) -> DataFrame:
    """(conv_id, depth, leaves, saved): what all chains that hang on a node, directly or over others, add up to.

    `chains` has conv_id, above and at (the node that it hangs on, null for the root's), leaves and saved.
    """
    place = (F.col("above").alias("conv_id"), F.col("at").alias("depth"))
    hanging = chains.where("above is not null")
    moved = stored(_sums(hanging, *place))
    found = moved
    while not moved.isEmpty():
        moved = stored(_sums(_sums(moved, "conv_id").join(hanging.select("conv_id", "above", "at"), "conv_id"), *place))
        found = found.unionByName(moved)
    return _sums(found, "conv_id", "depth")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the rebuilt conversations, from the empty one on.

    `turns` has conv_id (bigint), turn, role and text; other columns are ignored. Turns are ordered by
    `turn`, null first, then by role and text; null roles and texts are empty, repeated rows are
    repeated turns, and rows without conv_id are ignored. A node has conv_id (the smallest of its conversations), depth,
    parent_conv_id, n_convs, n_children, n_leaves (nodes below it, or itself, without children),
    saved_tokens (bytes of text that its subtree saves by storing each node's last turn once) and ends_sha256
    (of the ids of the conversations that end there). An empty table has no nodes.
    """
    rows, nodes = trie_nodes(turns)
    down = Window.partitionBy("conv_id").orderBy("depth")
    nodes = nodes.withColumn("heads_chain", F.lag("depth").over(down).isNull()).withColumn("ends_chain", F.lead("depth").over(down).isNull())
    above = nodes.select(F.col("conv_id").alias("above"), F.col("depth").alias("at"), F.col("node").alias("parent"))
    heads = nodes.where("heads_chain").select("conv_id", "parent", (F.col("depth") - 1).alias("at"))
    heads = stored(heads.join(above, ["parent", "at"], "left").select("conv_id", "above", "at"))

    branches = heads.where("above is not null").groupBy(F.col("above").alias("conv_id"), F.col("at").alias("depth")).agg(F.count("*").alias("branches"))
    n_children = F.coalesce("branches", F.lit(0)) + F.when(F.col("ends_chain"), 0).otherwise(1)
    nodes = nodes.join(branches, ["conv_id", "depth"], "left").withColumn("n_children", n_children)
    nodes = stored(nodes.withColumn("leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved", (F.col("n_convs") - 1) * F.col("size")))

    below = totals_of_hanging_chains(stored(_sums(nodes, "conv_id").join(heads, "conv_id")))
    below = below.select("conv_id", "depth", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda own, more: F.sum(F.col(own) + F.coalesce(more, F.lit(0))).over(up)
    nodes = nodes.join(below, ["conv_id", "depth"], "left").withColumn("n_leaves", total("leaves", "more_leaves")).withColumn("saved_tokens", total("saved", "more_saved"))
    tops = heads.select("conv_id", "above", (F.col("at") + 1).alias("depth"))
    return nodes.join(tops, ["conv_id", "depth"], "left").join(hashed_ends(rows), ["depth", "node"], "left").select(
        "conv_id", "depth", F.when(F.col("heads_chain"), F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return conversation_trie(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
