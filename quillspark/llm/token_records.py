"""Token ids of documents as files of length-delimited binary records, with an offset index.

A record is

    length of the payload          8 bytes, little-endian
    masked CRC-32 of those bytes   4 bytes
    payload                        document id (8), flags (1), token ids (2 or 4 each)
    masked CRC-32 of the payload   4 bytes
    line feed                      1 byte

Files hold ascending document ids, and their names sort in that order. Spark's own text writer
stores them, so a lost executor or a second attempt never leaves half a file behind. The index
says where each record lies, for reads in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.word_hashes import byte_table, hash_words, slices
from quillspark.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 150_000
# Words encoded in one call, and bytes of text taken at once: both bound a worker's memory.
WORDS_A_CALL = 8192
ENCODED_BYTES = 1 << 19
SPACES = byte_table(b" \n")
NO_DOC_ID, WIDE_IDS = 1, 2
INDEX = "file string, doc_id bigint, offset bigint, size bigint, start bigint, n_tokens bigint"


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to packed token ids.

    With `by_word` each distinct word is encoded once and remembered. That gives the ids of the
    whole text only for tokenizers that treat white space as nothing but a separator.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = sorted(i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.separator = special[-1] if special else None
        self.known: dict[int, bytes] = {}
        self.earlier: dict[int, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one text in which a special token stands between the words."""
        if self.separator is None or not words:
            return self._encode(words)
        joined = self.tokenizer.id_to_token(self.separator).join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.kind)
        cuts = np.flatnonzero(ids == self.separator)
        if len(cuts) != len(words) - 1:  # a word holds the special token itself
            return self._encode(words)
        body, width = ids.tobytes(), self.kind.itemsize
        return [body[a:b] for a, b in zip([0, *((cuts + 1) * width).tolist()], [*(cuts * width).tolist(), len(body)], strict=True)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text of a string column; a null text counts as empty."""
        if not self.by_word:
            return self._encode(texts.fill_null("").to_pylist())
        words = hash_words(texts, SPACES)
        hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known and k not in self.earlier]
        body = words.data.tobytes()
        fresh = {}
        for k in range(0, len(new), WORDS_A_CALL):
            part = new[k : k + WORDS_A_CALL]
            spans = zip(words.start[first[part]].tolist(), words.end[first[part]].tolist(), strict=True)
            fresh.update(zip([keys[i] for i in part], self._encode_words([body[a:b].decode() for a, b in spans]), strict=True))
        own = [fresh.get(k) or self.known.get(k) or self.earlier.get(k, b"") for k in keys]
        # Words of the last two generations are remembered, so frequent ones never leave for long.
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        self.known.update(zip(keys, own, strict=True))
        pool = np.frombuffer(b"".join(own), self.kind)
        sizes = np.array([len(x) for x in own], np.int64) // self.kind.itemsize
        starts, sizes = (np.cumsum(sizes) - sizes)[inverse], sizes[inverse]
        ends = np.cumsum(sizes)
        ids = pool[np.arange(sizes.sum()) + np.repeat(starts - (ends - sizes), sizes)]
        bounds = np.r_[0, ends][words.bounds].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def text_encoder(definition: str, by_word: bool) -> TextEncoder:
    """The encoder of this Python worker, whose remembered words outlive a task."""
    return TextEncoder(definition, by_word)


def encoded(
    docs: DataFrame, definition: str, by_word: bool, schema: str, rows: Callable[[pa.RecordBatch, list[bytes], np.dtype], pa.RecordBatch]
) -> DataFrame:
    """`docs` through `rows`, which gets each batch with its texts' packed ids and their type."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value, by_word)
        for batch in slices(batches, ENCODED_BYTES):
            yield rows(batch, encoder.encode(batch.column("text")), encoder.kind)

    return docs.mapInArrow(run, schema)


def masked_crc(body: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(body)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A record but for its line feed."""
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))])


def record(content: bytes, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id and token ids of the record at `offset`, and where the next one begins."""
    length = content[offset : offset + 8]
    (size,) = struct.unpack("<Q", length)
    payload = content[offset + 12 : offset + 12 + size]
    checks = content[offset + 8 : offset + 12] + content[offset + 12 + size : offset + 16 + size]
    if checks != struct.pack("<II", masked_crc(length), masked_crc(payload)):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, flags = struct.unpack_from("<qB", payload)
    ids = np.frombuffer(payload, "<u4" if flags & WIDE_IDS else "<u2", offset=9)
    return None if flags & NO_DOC_ID else doc_id, ids, offset + 17 + size


def write_records(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, by_word: bool = False, files: int | None = None) -> None:
    """Writes the token ids of every text of `docs` (doc_id bigint, text) below `path`, and the index.

    `end_id` closes each document. A null text counts as empty; rows without doc_id come first;
    repeated rows give repeated records. `files` defaults to the number of shuffle partitions.
    """
    spark = docs.sparkSession

    def framed(batch: pa.RecordBatch, texts: list[bytes], kind: np.dtype) -> pa.RecordBatch:
        end, wide = np.array([end_id], kind).tobytes(), WIDE_IDS if kind.itemsize == 4 else 0
        frames = [
            frame(struct.pack("<qB", d or 0, wide | (NO_DOC_ID if d is None else 0)) + ids + end)
            for d, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True)
        ]
        return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["record"])

    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    # The cast keeps the bytes as they are, and the writer ends each row with a line feed.
    encoded(ordered, definition, by_word, "record binary", framed).select(F.col("record").cast("string")).write.text(f"{path}/records")

    _scan(spark, path, INDEX, lambda _, ids: ()).write.parquet(f"{path}/index")


def _scan(spark: SparkSession, path: str, schema: str, more: Callable[[int | None, np.ndarray], tuple]) -> DataFrame:
    """One row per record: its place, start and n_tokens within its file, and what `more` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content"), strict=True):
                name, body = file.as_py(), content.as_py()
                rows, at, start = [], 0, 0
                while at < len(body):
                    doc_id, ids, after = record(body, at)
                    rows.append((name, doc_id, at, after - at, start, len(ids), *more(doc_id, ids)))
                    at, start = after, start + len(ids)
                columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], names=names)

    fields = [x.split() for x in schema.split(", ")]
    names = [n for n, _ in fields]
    kinds = [{"string": pa.string(), "bigint": pa.int64(), "array<int>": pa.list_(pa.int32())}[t] for _, t in fields]
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    return stored.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(run, schema)


def read_records(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """Records below `path` as doc_id and ids; with rows of the index, those records only."""
    records = _scan(spark, path, f"{INDEX}, ids array<int>", lambda _, ids: (ids.astype(np.int32),))
    if index is not None:
        records = records.join(index.select("file", "offset"), ["file", "offset"], "left_semi")
    return records.select("doc_id", "ids")


def tokens_before(index: DataFrame) -> DataFrame:
    """For each file the number of ids in all files before it."""
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # One row a file, so a single ordered window is enough.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document as a record, reads the files back, and describes each record found."""
    path = scratch_path(spark, "token-records")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_records(docs, path, tokenizer_definition(), by_word=True)
    found = _scan(spark, path, f"{INDEX}, ids_crc32 bigint", lambda _, ids: (zlib.crc32(ids.astype("<u4").tobytes()),))
    return found.join(tokens_before(spark.read.parquet(f"{path}/index")), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
