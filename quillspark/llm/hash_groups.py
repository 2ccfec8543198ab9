"""Finds what equal 64-bit hashes have in common, with packed rows instead of a row per hash.

A task gathers the hashes of some hundred thousand words, settles what it can among them, and sends
on only what other tasks may need. Entries travel as binary columns, one row per task and hash
range, with the bytes of equal significance side by side, so that Spark's compression removes
the constant ones. However many rows share a hash, each gathering sends a hash's entries of one
document only, so no range outgrows the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "part int, hash binary, doc binary, place binary, settled boolean"
PLACES = "doc_id bigint, places binary"
# Words whose hashes a task gathers before it settles and sends them. Each takes about 150 bytes meanwhile, and workers keep some of that.
GATHERED = 1 << 18
# The same where most hashes are sent on, which larger portions compress better.
GATHERED_PLACES = 1 << 21


def pack(values: np.ndarray) -> bytes:
    """The values' bytes, those of equal significance together."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(body: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(body, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)


def packed_batch(parts: np.ndarray, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, settled: bool) -> pa.RecordBatch:
    """One row per part with all of its entries, in their given order."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    cuts = np.r_[group_starts(parts), len(parts)]
    rows: list[list] = [[], [], [], [], []]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = order[a:b]
        for column, value in zip(rows, (int(parts[a]), pack(hashes[own]), pack(docs[own]), pack(places[own]), settled), strict=True):
            column.append(value)
    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_())
    names = ("part", "hash", "doc", "place", "settled")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names=names)


def by_document(docs: np.ndarray, places: np.ndarray) -> pa.Table:
    """One row per document with its places as packed bytes."""
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    cuts = np.r_[group_starts(docs), len(docs)]
    return pa.table({
        "doc_id": pa.array(docs[cuts[:-1]], pa.int64()),
        "places": pa.array([places[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
    })


def gathered(
    entries: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int = GATHERED
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joins small (hash, document, place) arrays to ones of about `size` entries."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    n = 0
    for entry in entries:
        held.append(entry)
        n += len(entry[0])
        if n >= size:
            joined = map(np.concatenate, zip(*held, strict=True))
            held, n = [], 0
            yield tuple(joined)
    if n:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def group_extremes(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts by hash, and for each entry in it the group's number, least and greatest document."""
    order = np.argsort(hashes, kind="stable")
    starts = group_starts(hashes[order])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(hashes)]))
    own = docs[order]
    return order, group, np.minimum.reduceat(own, starts)[group], np.maximum.reduceat(own, starts)[group]


def places_of(
    df: DataFrame,
    entries: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]],
    ranges: int,
    anchor_every: int | None = None,
) -> DataFrame:
    """Places of documents whose hash other documents have too, as one (doc_id, places) row a document.

    Without `anchor_every`: the places whose hash also occurs in a document with a smaller id.
    With it: places whose hash is at an anchor, a place divisible by `anchor_every`, of one of at
    least two documents that have it; hashes that one task finds in several documents count in
    any case. `places` holds int32 values. What is found travels in one row per hash range and each of
    `ranges` groups of documents, whose number should follow that of the documents.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, docs, places in gathered(entries(batches), GATHERED_PLACES):
            order, _, least, greatest = group_extremes(hashes, docs)
            own = docs[order]
            found = least < greatest if anchor_every else own > least
            if found.any():
                hit = order[found]
                part = (docs[hit] % ranges).astype(np.int32)
                yield packed_batch(part, np.zeros(len(hit), np.uint8), docs[hit], places[hit], True)
            # In document order, so that the packed bytes repeat.
            sent = np.sort(order[own == least])
            h = hashes[sent]
            part = ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            yield packed_batch(part, h.astype(np.uint32) if anchor_every else h, docs[sent], places[sent], False)

    def match(table: pa.Table) -> pa.Table:
        docs, places, open_ = [], [], []
        for row in table.select(["hash", "doc", "place", "settled"]).to_pylist():
            d, p = unpack(row["doc"], np.int64), unpack(row["place"], np.int32)
            if row["settled"]:
                docs.append(d)
                places.append(p)
            else:
                open_.append((unpack(row["hash"], np.uint32 if anchor_every else np.uint64), d, p))
        if open_:
            h, d, p = map(np.concatenate, zip(*open_, strict=True))
            order, group, least, greatest = group_extremes(h, d)
            found = d[order] > least
            if anchor_every:
                anchored = np.bincount(group, p[order] % anchor_every == 0) > 0
                found = (least < greatest) & anchored[group]
            docs.append(d[order[found]])
            places.append(p[order[found]])
        d, p = np.concatenate(docs), np.concatenate(places)
        return pa.Table.from_batches([packed_batch((d % ranges).astype(np.int32), np.zeros(len(d), np.uint8), d, p, True)])

    def collect(table: pa.Table) -> pa.Table:
        columns = (("doc", np.int64), ("place", np.int32))
        return by_document(*(np.concatenate([unpack(x, t) for x in table.column(c).to_pylist()]) for c, t in columns))

    matched = df.mapInArrow(settle, PACKED).groupBy("part").applyInArrow(match, PACKED)
    return matched.groupBy("part").applyInArrow(collect, PLACES)


# Yields hashes, documents, and a size class (0 to 127) of each document.
Entries = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]
MANY = 128


def widespread(df: DataFrame, entries: Entries, limit: int) -> DataFrame:
    """Hashes that more than `limit` documents have, and their number `n`; each (hash, document) pair comes once."""
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, *_ in gathered(entries(batches)):
            values, counts = np.unique(hashes, return_counts=True)
            part = ((values >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            yield packed_batch(part, values, np.zeros(len(values), np.uint8), counts.astype(np.int32), False)

    def total(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([unpack(x, np.uint64) for x in table.column("hash").to_pylist()])
        counts = np.concatenate([unpack(x, np.int32) for x in table.column("place").to_pylist()])
        values, group = np.unique(hashes, return_inverse=True)
        n = np.bincount(group, counts).astype(np.int64)
        return pa.table({"hash": pa.array(values[n > limit].view(np.int64)), "n": pa.array(n[n > limit])})

    return df.mapInArrow(count, PACKED).groupBy("part").applyInArrow(total, "hash bigint, n bigint")


def links_of(df: DataFrame, entries: Entries, limit: int) -> DataFrame:
    """Links (doc_id, other, direct) between documents with a common hash.

    All pairs of up to `limit` documents with a hash are direct links, unless their size classes are more than
    one apart. More documents
    than that are each linked to the least of them, which joins them but leaves their pairs open. A
    task that finds so many links its own documents and passes on the least one for all.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def stars(docs: np.ndarray, least: np.ndarray) -> np.ndarray:
        return np.unique(np.c_[docs, least][docs > least], axis=0)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, docs, sizes in gathered(entries(batches)):
            order, group, least, _ = group_extremes(hashes, docs)
            own = docs[order]
            many = np.bincount(group)[group] > limit
            pairs = stars(own[many], least[many])
            if len(pairs):
                part = (pairs[:, 0] % parts).astype(np.int32)
                yield packed_batch(part, np.zeros(len(pairs), np.uint8), pairs[:, 0], pairs[:, 1], True)
            kept = ~many | (own == least)
            sent, many = order[kept], many[kept]
            back = np.argsort(sent)
            h = hashes[sent[back]]
            part = ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            yield packed_batch(part, h, docs[sent[back]], (sizes[sent] + MANY * many)[back].astype(np.uint8), False)

    def match(table: pa.Table) -> pa.Table:
        star, direct, open_ = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)], []
        for row in table.select(["hash", "doc", "place", "settled"]).to_pylist():
            docs = unpack(row["doc"], np.int64)
            if row["settled"]:
                star.append(np.c_[docs, unpack(row["place"], np.int64)])
            else:
                open_.append((unpack(row["hash"], np.uint64), docs, unpack(row["place"], np.uint8)))
        if open_:
            hashes, docs, sizes = map(np.concatenate, zip(*open_, strict=True))
            order, group, least, _ = group_extremes(hashes, docs)
            own, size, classes = docs[order], np.bincount(group)[group], (sizes[order] % MANY).astype(np.int16)
            many = (np.bincount(group, sizes[order] >= MANY) > 0)[group] | (size > limit)
            star.append(stars(own[many], least[many]))
            few = np.flatnonzero(~many & (size > 1))
            for step in range(1, size[few].max(initial=1)):  # each with the one so many places on in its group
                few = few[few + step < len(own)]
                few = few[group[few] == group[few + step]]
                near = few[np.abs(classes[few] - classes[few + step]) <= 1]
                direct.append(np.unique(np.c_[np.maximum(own[near], own[near + step]), np.minimum(own[near], own[near + step])], axis=0))
        star, direct = (np.unique(np.concatenate(x), axis=0) for x in (star, direct))
        found = np.concatenate([star, direct])
        return pa.table({
            "doc_id": pa.array(found[:, 0], pa.int64()), "other": pa.array(found[:, 1], pa.int64()),
            "direct": pa.array(np.arange(len(found)) >= len(star)),
        })

    return df.mapInArrow(settle, PACKED).groupBy("part").applyInArrow(match, "doc_id bigint, other bigint, direct boolean")
