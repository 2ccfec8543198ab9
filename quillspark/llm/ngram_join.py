"""Documents that share most of their word n-grams: an exact Jaccard self-join.

Shingles have one global order, those of rare words first. Two similar documents cannot differ in all
of their first shingles, so each document is indexed under a prefix of its set only. Rare shingles
are indexed one by one. A shingle that very many documents have says little alone, so
frequent ones fall into classes and are indexed in pairs from the same class, for which the
prefix is extended: n differences break at most n of its single shingles and surplus class members.
Documents with a common index entry form candidate groups, and whole sets are then compared
within each group, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.components import connected_components, stored
from quillspark.llm.hash_groups import Entries, gathered, group_starts, links_of, widespread
from quillspark.llm.word_hashes import BASE, WHITE_SPACE, Words, byte_table, hash_words, mix, slices, window_hashes
from quillspark.session import checkpointed

WORDS = byte_table(WHITE_SPACE, fold_case=True)
# A shingle is frequent if more documents than this are indexed under it.
FREQUENT_DOCS = 8
# Most frequent shingles that tasks are told of. The limit above rises only if more shingles than this pass it,
# as the pairs of documents under one shingle grow with its square.
FREQUENT_SHINGLES = 4_000_000
# Shingles are also counted in so many ranges of their hashes. Sets that differ more in these
# counts than similar sets may differ at all need no comparison.
RANGES = 128
# Counts in few ranges tell little of large sets. What these leave is compared by counts in more ranges,
# twice as many until each has this many shingles at most, on average, or up to the most ranges.
RANGE_SHINGLES = 4
MOST_RANGES = 4096
# A word is frequent if it is at least one in so many of the frequent words' occurrences.
WORD_SHARE = 100_000
# Documents and shingles that are compared as one block.
BLOCK_DOCS = 2500
BLOCK_SHINGLES = 600_000


@dataclass
class Frequencies:
    """Sorted hashes of frequent shingles and of frequent words, and the words' levels of frequency."""

    shingles: np.ndarray
    words: np.ndarray
    levels: np.ndarray

    def commonness(self, words: Words, first: np.ndarray, size: int) -> np.ndarray:
        """How common the words of each shingle are, in sum; `first` has the shingles' first words."""
        total = np.zeros(len(words.hashes) + 1, np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
            np.cumsum(np.where(self.words[at] == words.hashes, self.levels[at], 0), out=total[1:])
        return total[np.minimum(first + size, len(total) - 1)] - total[first]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of each text's distinct shingles, ordered by text, then hash."""
    return ordered_shingles(hash_words(texts, WORDS), size)[:2]


def ordered_shingles(words: Words, size: int, known: Frequencies | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same, and how common each shingle's words are, which then comes before the hash in the order."""
    owner, counts = words.text_index(), np.diff(words.bounds)
    hashes, first = window_hashes(words, size)
    level = known.commonness(words, first, size) if known else np.zeros(len(first), np.int64)
    found = [(owner[first], hashes, level)]
    for n in range(1, size):  # a shorter text is one shingle
        whole = np.flatnonzero(counts == n)
        h = np.zeros(len(whole), np.uint64)
        for k in range(n):
            h = h * BASE + words.hashes[words.bounds[whole] + k]
        found.append((whole, mix(h + np.uint64(n)), np.zeros(len(whole), np.int64)))
    owner, hashes, level = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((hashes, level, owner)) if known else np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])][: len(owner)]
    return owner[new], hashes[new], level[order][new]


def least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of n shares at least with any set similar to it."""
    return -(-percent * n // 100)


def index_entries(owner: np.ndarray, hashes: np.ndarray, n_texts: int, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of the index entries of sorted shingle sets."""
    sizes = np.bincount(owner, minlength=n_texts)
    needed = sizes - least_overlap(sizes, percent) + 1
    common = np.zeros(len(hashes), bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
    rare = np.flatnonzero(~common)
    rare_counts = np.bincount(owner[rare], minlength=n_texts)
    rank = np.arange(len(rare)) - (np.cumsum(rare_counts) - rare_counts)[owner[rare]]
    single = rare[rank < needed[owner[rare]]]
    entries = [(owner[single], hashes[single])]
    bounds = np.r_[0, np.cumsum(sizes)]
    for i in np.flatnonzero(rare_counts < needed).tolist():
        own = slice(bounds[i], bounds[i + 1])
        shared = hashes[own][common[own]]
        # Both texts of a pair must use the same classes, so their number follows from the smaller
        # text's size, of which the other text knows the range.
        for level in {int(least_overlap(int(sizes[i]), percent)).bit_length(), int(sizes[i]).bit_length()}:
            h = _class_pairs(shared, max(1, (1 << level) // 32), int(needed[i] - rare_counts[i]))
            entries.append((np.full(len(h), i), mix(h + np.uint64(level))))
    return tuple(map(np.concatenate, zip(*entries, strict=True)))


def _class_pairs(shingles: np.ndarray, classes: int, needed: int) -> np.ndarray:
    """Hashes of the pairs within each class, over the shortest prefix with `needed` surplus members."""
    group = (shingles >> np.uint64(20)) % np.uint64(classes)
    _, first = np.unique(group, return_index=True)
    surplus = np.ones(len(shingles), np.int64)
    surplus[first] = 0
    end = int(np.searchsorted(np.cumsum(surplus), needed)) + 1
    shingles, group = shingles[:end], group[:end]
    order = np.argsort(group, kind="stable")
    cuts = np.r_[group_starts(group[order]), len(order)]
    pairs = [np.zeros(0, np.uint64)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = shingles[order[a:b]]
        i, j = np.triu_indices(len(own), 1)
        pairs.append(own[i] * BASE + own[j])
    return np.concatenate(pairs)


def frequent_words(docs: DataFrame) -> Frequencies:
    """Words that make up a set share of all text, which bounds their number by WORD_SHARE.

    Tasks report what is frequent among some million words at a time.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (hash_words(batch.column("text"), WORDS).hashes for batch in slices(batches))
        for found, *_ in gathered((h, h[:0], h[:0]) for h in hashes):
            values, counts = np.unique(found, return_counts=True)
            often = counts >= max(3, len(found) // (2 * WORD_SHARE))
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often], pa.int64())], names=["hash", "n"])

    counted = checkpointed(docs.select("text").mapInArrow(report, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")))
    limit = max(8, counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // WORD_SHARE)
    rows = counted.where(F.col("n") >= limit).collect()
    values = np.array([r.hash for r in rows], np.int64).view(np.uint64)
    order = np.argsort(values)
    levels = 1 + np.log2(np.array([r.n for r in rows])[order] / limit) if rows else np.zeros(0)
    return Frequencies(np.zeros(0, np.uint64), values[order], levels.astype(np.int64))


def frequency_limit(found: DataFrame) -> int:
    """The least limit, FREQUENT_DOCS or more, that at most FREQUENT_SHINGLES of the shingles `found` (hash, n) exceed."""
    above = 0
    for n, shingles in sorted(found.groupBy("n").agg(F.count("*")).collect(), reverse=True):
        above += shingles
        if above > FREQUENT_SHINGLES:
            return n
    return FREQUENT_DOCS


def range_counts(owner: np.ndarray, hashes: np.ndarray, ranges: np.ndarray) -> pa.Array:
    """For each text a byte per range, with the number of its shingles there (255 for more); `ranges` are powers of two."""
    ends = np.cumsum(ranges)
    cell = (ends - ranges)[owner] + (hashes % ranges.astype(np.uint64)[owner]).astype(np.int64)
    counts = np.minimum(np.bincount(cell, minlength=ends[-1]), 255).astype(np.uint8)
    return pa.array([counts[end - n : end].tobytes() for end, n in zip(ends, ranges, strict=True)], pa.binary())


def count_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """By how much the counts of each pair differ in sum, over the ranges of the one that has fewer."""
    sides = [[np.frombuffer(x, np.uint8) for x in side.to_pylist()] for side in (left, right)]
    sizes = np.array([[len(x) for x in side] for side in sides]).reshape(2, -1)
    result = np.zeros(len(left), np.int64)
    for a, b in np.unique(sizes, axis=1).T:
        rows = np.flatnonzero((sizes[0] == a) & (sizes[1] == b))
        for part in np.array_split(rows, 1 + len(rows) * max(a, b) // 4_000_000):
            # Equal remainders by the smaller number of ranges are one range.
            x, y = (np.minimum(np.array([side[i] for i in part], np.int16).reshape(len(part), -1, min(a, b)).sum(axis=1), 255) for side in sides)
            result[part] = np.abs(x - y).sum(axis=1)
    return result


def set_keys(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and a 128-bit key that equal shingle sets share."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, hashes = shingle_sets(batch.column("text"), size)
            n = np.bincount(owner, minlength=batch.num_rows)
            keys = []
            for salt in (1, 2):
                total = np.r_[np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)))]
                ends = np.cumsum(n)
                keys.append(pa.array((total[ends] - total[ends - n]).view(np.int64)))
            fine = RANGES << np.ceil(np.log2(np.clip(n / (RANGES * RANGE_SHINGLES), 1, MOST_RANGES // RANGES))).astype(np.int64)
            counts = [range_counts(owner, hashes, ranges) for ranges in (np.full(batch.num_rows, RANGES), fine)]
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), *keys, *counts]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "key1", "key2", "counts", "fine_counts"])

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, counts binary, fine_counts binary")


def drop_distant(pairs: DataFrame, sets: DataFrame, counts: str, percent: int) -> DataFrame:
    """`pairs` (doc_id, other) without those of sets whose `counts` rule out that they are similar."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("n").to_numpy()
            # Similar sets share percent / (100 + percent) of their sizes' sum.
            most = total - 2 * -(-percent * total // (100 + percent))
            yield batch.select(["doc_id", "other"]).filter(pa.array(count_distances(batch.column("a"), batch.column("b")) <= most))

    own = sets.select("doc_id", "n_shingles", F.col(counts).alias("a"))
    other = own.select(F.col("doc_id").alias("other"), F.col("n_shingles").alias("n2"), F.col("a").alias("b"))
    both = pairs.join(own, "doc_id").join(other, "other").select("doc_id", "other", (F.col("n_shingles") + F.col("n2")).alias("n"), "a", "b")
    return both.mapInArrow(near, "doc_id bigint, other bigint")


def overlaps(owner_a: np.ndarray, owner_b: np.ndarray, tokens_a: np.ndarray, tokens_b: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, given as (owner, token) pairs.

    Tokens of many sets are counted by a matrix product, the others by their lists of sets.
    """
    _, codes = np.unique(np.r_[tokens_a, tokens_b], return_inverse=True)
    a, b = codes[: len(tokens_a)], codes[len(tokens_a) :]
    n = codes.max(initial=-1) + 1
    in_a, in_b = np.bincount(a, minlength=n), np.bincount(b, minlength=n)
    heavy = (in_a * in_b) * 64 > shape[0] * shape[1]
    column = np.cumsum(heavy) - 1
    result = np.zeros(shape, np.float32)
    for start in range(0, int(heavy.sum()), 2048):
        sides = []
        for owner, code, rows in ((owner_a, a, shape[0]), (owner_b, b, shape[1])):
            own = heavy[code] & (column[code] >= start) & (column[code] < start + 2048)
            side = np.zeros((rows, 2048), np.float32)
            side[owner[own], column[code[own]] - start] = 1
            sides.append(side)
        result += sides[0] @ sides[1].T
    order = np.argsort(b, kind="stable")
    first = np.cumsum(in_b) - in_b
    light = np.flatnonzero(~heavy[a] & (in_b[a] > 0))
    steps = np.cumsum(in_b[a[light]]) // 4_000_000
    for part in np.split(light, np.flatnonzero(np.diff(steps)) + 1):
        repeats = in_b[a[part]]
        offset = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        partner = owner_b[order[np.repeat(first[a[part]], repeats) + offset]]
        cells, counts = np.unique(np.repeat(owner_a[part], repeats) * shape[1] + partner, return_counts=True)
        result.ravel()[cells] += counts
    return result


def compare_blocks(table: pa.Table, left: int, right: int, size: int, percent: int) -> pa.Table:
    """Links between the texts of two blocks: each linked text with the least it is connected to here.

    `links` counts the documents whose sets are similar.
    """
    sides = []
    for block in (left, right):
        rows = table.filter(pa.compute.equal(table.column("block"), block))
        rows = rows.take(pa.array(np.unique(rows.column("doc_id").to_numpy(), return_index=True)[1]))
        owners, tokens, n = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
        for batch in slices(rows.to_batches()):
            owner, hashes = shingle_sets(batch.column("text"), size)
            owners.append(owner + n)
            tokens.append(hashes)
            n += batch.num_rows
        owner = np.concatenate(owners)
        sides.append((rows.column("doc_id").to_numpy(), rows.column("copies").to_numpy(), np.bincount(owner, minlength=n), owner, np.concatenate(tokens)))
    (ids_a, copies_a, n_a, owner_a, tokens_a), (ids_b, copies_b, n_b, owner_b, tokens_b) = sides
    shared = overlaps(owner_a, owner_b, tokens_a, tokens_b, (len(ids_a), len(ids_b)))
    similar = 100 * shared.astype(np.float64) >= percent * (n_a[:, None] + n_b - shared.astype(np.float64))
    if left == right:
        np.fill_diagonal(similar, False)
    a, b = np.flatnonzero(similar.any(axis=1)), np.flatnonzero(similar.any(axis=0))
    similar = similar[np.ix_(a, b)]
    links = [similar @ copies_b[b], copies_a[a] @ similar]
    least_a, least_b = ids_a[a].copy(), ids_b[b].copy()
    far = np.iinfo(np.int64).max
    changed = len(a) > 0
    while changed:
        before = least_a.sum() + least_b.sum()
        least_a = np.minimum(least_a, np.where(similar, least_b, far).min(axis=1))
        least_b = np.minimum(least_b, np.where(similar, least_a[:, None], far).min(axis=0))
        changed = least_a.sum() + least_b.sum() != before
    parts = [(ids_a[a], least_a, links[0])] + ([(ids_b[b], least_b, links[1])] if left != right else [])
    ids, least, n = map(np.concatenate, zip(*parts, strict=True))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "other": pa.array(least, pa.int64()), "links": pa.array(n, pa.int64())})


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of `size`-word shingles have a Jaccard similarity of `percent` or more.

    `docs` has doc_id (bigint) and text; repeats of a row count once. Words are runs of characters other than ASCII
    white space, compared without regard to ASCII case; a text of fewer words is one shingle. The
    result has doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and n_links
    (similar other documents). Texts without words have no shingles and no links; a row without
    doc_id is linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    sets = checkpointed(set_keys(docs, size).distinct())
    own = sets.where("doc_id is not null and n_shingles > 0")
    spark = docs.sparkSession

    def entries(shared) -> Entries:
        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in slices(batches):
                owner, hashes, _ = ordered_shingles(hash_words(batch.column("text"), WORDS), size, shared.value)
                sizes = np.bincount(owner, minlength=batch.num_rows)
                # Sizes of similar sets differ by a factor of 100 / percent at most, hence by one class.
                classes = (np.log(np.maximum(sizes, 1)) / np.log(100.5 / percent)).astype(np.uint8)
                owner, hashes = index_entries(owner, hashes, batch.num_rows, shared.value.shingles, percent)
                yield hashes, batch.column("doc_id").to_numpy()[owner], classes[owner]

        return index

    frequencies = frequent_words(known)
    found = checkpointed(widespread(known, entries(spark.sparkContext.broadcast(frequencies)), FREQUENT_DOCS))
    limit = frequency_limit(found)
    frequencies.shingles = np.sort(found.where(F.col("n") > limit).select("hash").toArrow().column("hash").to_numpy().view(np.uint64))
    links = checkpointed(links_of(known, entries(spark.sparkContext.broadcast(frequencies)), limit))
    near = links.where("direct").select("doc_id", "other").distinct()
    for counts in ("counts", "fine_counts"):
        near = checkpointed(drop_distant(near, own, counts, percent))
    groups = connected_components(near.unionByName(links.where("not direct").select("doc_id", "other")))
    groups = groups.unionByName(groups.select(F.col("component").alias("doc_id"), "component").distinct())

    # Of equal sets one document is compared for all.
    keys = ["key1", "key2", "n_shingles"]
    equal = stored(own.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    twins = stored(own.join(equal, keys).select("doc_id", "first", "copies"))
    members = groups.join(twins, "doc_id", "left").where("first is null or first = doc_id").select("doc_id", "component", F.coalesce("copies", F.lit(1)).alias("copies"))
    members = stored(members.join(own.select("doc_id", "n_shingles"), "doc_id"))
    found = stored(_compare(known, members, size, percent))

    linked = connected_components(found)
    counts = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    first = F.coalesce("first", "doc_id")
    result = sets.select("doc_id", "n_shingles").join(twins, "doc_id", "left").select(
        "doc_id", "n_shingles", first.alias("first"), (F.coalesce("copies", F.lit(1)) - 1).alias("twins")
    )
    linked = linked.join(counts, "doc_id", "full").select(F.col("doc_id").alias("first"), "component", "links")
    return result.join(linked, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"), (F.col("twins") + F.coalesce("links", F.lit(0))).alias("n_links")
    )


def _compare(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Compares the whole sets of all members of each candidate group.

    Small groups share tasks. A large group is cut into blocks by the sizes of its sets. Each pair of blocks
    is a task, to which only members go whose size some set of the other block may match.
    """
    # Sizes of similar sets differ by one class at most.
    members = members.withColumn("size_class", F.floor(F.log("n_shingles") / math.log(100.5 / percent)).cast("int"))
    weight = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)
    classes = members.groupBy("component", "size_class").agg(F.count("*").alias("n"), weight.alias("weight"))
    group = Window.partitionBy("component")

    def weight_up_to(step: int) -> Column:
        upward = group.orderBy("size_class").rangeBetween(Window.unboundedPreceding, step)
        return F.coalesce(F.sum("weight").over(upward), F.lit(0.0))

    classes = stored(classes.select(
        "component", "size_class", "weight", weight_up_to(-2).alias("from"), weight_up_to(-1).alias("start"), weight_up_to(1).alias("to"),
        (F.sum("weight").over(group) <= 1).alias("alone"), F.sum("n").over(group).alias("n"),
    ).where("n > 1"))
    tasks = 1 + int(classes.where("alone").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0] * 2)

    def block(position: Column) -> Column:
        return F.when(F.col("alone"), 0).otherwise(F.floor(position)).cast("int")

    # Small groups are negative numbers of tasks, large ones are named by their component.
    task = F.when(F.col("alone"), -1 - F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = stored(members.join(classes.drop("n"), ["component", "size_class"]).select(
        "doc_id", "copies", task.alias("task"), block(F.col("start") + share * F.col("weight")).alias("block"),
        block(F.col("from")).alias("from"), block(F.col("to")).alias("to"),
    ))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return compare_blocks(table, key[1].as_py(), key[2].as_py(), size, percent)

    # Texts travel to the comparison, as they compress and hashes of their shingles do not.
    texts = docs.join(chosen, "doc_id").withColumn("with", F.explode(F.sequence("from", "to")))
    keyed = texts.select("doc_id", "copies", "text", "block", "task", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    return keyed.groupBy("task", "low", "high").applyInArrow(compare, "doc_id bigint, other bigint, links bigint")


def ngram_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85 % alike."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, percent=85)
