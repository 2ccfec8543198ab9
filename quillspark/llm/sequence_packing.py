"""Packs documents into training sequences by best fit under conflicts.

Every open bin knows its free room and carries two bitmaps, of its sources and of its groups of
duplicates. Bins are kept by free room; the search starts at the tightest one that has room and
goes on to the next until it finds a bin without a conflict.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.components import stored
from quillspark.llm.ngram_join import similar_documents
from quillspark.llm.token_records import encoded, tokenizer_definition
from quillspark.session import checkpointed

CAPACITY = 2048
# Documents of one source that a sequence may hold.
SOURCE_PLACES = 4
# Rows that one task packs, on average; every row belongs to one such group.
GROUP_ROWS = 16_384
PACKED = "bin bigint, doc_id bigint, piece int, place int, length int"


class BestFit:
    """Open bins by free room; `rooms` has a bit for each free room that some bin has."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.rooms = 0
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.taken: list[int] = []
        self.marks: list[int] = []

    def add(self, length: int, marks: int, places: int = 0) -> tuple[int, int]:
        """The bin for an item, and the item's place in it.

        Items that share a mark never meet. Of the bits in `places` the item takes one that is free in its bin.
        """
        above = self.rooms >> length
        room = length
        while above:
            skip = (above & -above).bit_length() - 1
            room += skip
            bins = self.by_room[room]
            for k, b in enumerate(bins):
                if not self.marks[b] & marks and (not places or self.marks[b] & places != places):
                    bins[k] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.rooms ^= 1 << room
                    return self._put(b, length, marks, places)
            above >>= skip + 1
            room += 1
        self.taken.append(0)
        self.marks.append(0)
        return self._put(len(self.taken) - 1, length, marks, places)

    def _put(self, b: int, length: int, marks: int, places: int) -> tuple[int, int]:
        place = self.taken[b]
        self.taken[b] += length
        free = places & ~self.marks[b]
        self.marks[b] |= marks | free & -free
        room = self.capacity - self.taken[b]
        if room:
            self.by_room[room].append(b)
            self.rooms |= 1 << room
        return b, place


def pack_sequences(docs: DataFrame, capacity: int = CAPACITY, source_places: int = SOURCE_PLACES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assigns documents to sequences of at most `capacity` tokens.

    `docs` has doc_id (bigint), length (tokens, at least 1), source and cluster (equal for
    duplicates of each other). A document longer than a sequence fills whole ones and leaves a rest to pack. A
    sequence holds at most one piece of a cluster's rests and `source_places` of a source; a null source
    or cluster conflicts with nothing. The result has a row per piece: bin, doc_id, piece (from
    0), place (first token in the sequence) and length. Repeated rows are packed as they come.
    """
    # Lengths may cost a pass over all texts, so they are stored before they are counted.
    items = checkpointed(docs.select("doc_id", F.col("length").cast("int").alias("length"), "source", "cluster"))
    groups = 1 + items.count() // group_rows
    # The hash of the row itself spreads hot sources and clusters over all groups.
    keyed = items.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(groups)).cast("int"))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["length", "doc_id", "source", "cluster"]).to_pylist(), key=lambda r: (-(r["length"] % capacity), r["doc_id"] or 0))
        copies = Counter(r["cluster"] for r in rows)
        # A bit for each place of each source, then one for each cluster with several members here.
        sources = {s: i for i, s in enumerate(dict.fromkeys(r["source"] for r in rows))}
        clusters = {c: i for i, c in enumerate((c for c, n in copies.items() if n > 1 and c is not None), len(sources) * source_places)}
        bins, out, full = BestFit(capacity), [], 0
        for r in rows:
            pieces, rest = divmod(r["length"], capacity)
            for k in range(pieces):
                full += 1
                out.append((-full, r["doc_id"], k, 0, capacity))
            if rest:
                marks = 1 << clusters[r["cluster"]] if r["cluster"] in clusters else 0
                places = 0 if r["source"] is None else ((1 << source_places) - 1) << (sources[r["source"]] * source_places)
                b, place = bins.add(rest, marks, places)
                out.append((b, r["doc_id"], pieces, place, rest))
        number, doc_id, piece, place, length = zip(*out, strict=True)
        # Bins of whole pieces count down from -1; adding the others' number gives each its own.
        own = np.array(number, np.int64)
        own = np.where(own < 0, len(bins.taken) - 1 - own, own) + (key[0].as_py() << 32)
        return pa.table([pa.array(own), pa.array(doc_id, pa.int64()), *(pa.array(x, pa.int32()) for x in (piece, place, length))],
                        names=["bin", "doc_id", "piece", "place", "length"])

    return keyed.groupBy("part").applyInArrow(pack, PACKED)


def token_lengths(docs: DataFrame, definition: str, by_word: bool = True) -> DataFrame:
    """doc_id, source, cluster and length of each text with an end token; equal texts share a cluster."""

    def measured(batch: pa.RecordBatch, texts: list[bytes], kind: np.dtype) -> pa.RecordBatch:
        lengths = pa.array([len(t) // kind.itemsize + 1 for t in texts], pa.int32())
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "cluster")), lengths], names=["doc_id", "source", "cluster", "length"])

    keyed = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.when(F.length("text") > 0, F.xxhash64("text")).alias("cluster"), "text")
    return encoded(keyed, definition, by_word, "doc_id bigint, source string, cluster bigint, length int", measured)


def cluster_near_copies(lengths: DataFrame, docs: DataFrame) -> DataFrame:
    """`lengths` with one cluster for each group of near copies among `docs`; texts without words keep theirs."""
    groups = similar_documents(docs).where("n_shingles > 0").select("doc_id", "component_id")
    return lengths.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("component_id", "cluster")).drop("component_id")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens, near copies in different ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    # Stored at once, so that no later step encodes the texts again.
    lengths = stored(token_lengths(docs, tokenizer_definition()))
    return pack_sequences(cluster_near_copies(lengths, docs))
