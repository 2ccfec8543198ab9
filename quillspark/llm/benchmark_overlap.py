"""Finds and removes benchmark passages in training documents.

The test items form one generalised suffix automaton over word numbers. Each document runs
through it word by word; the automaton holds the longest item passage that ends at the current
word. Words outside the items' vocabulary return it to its root, so only runs of item words that
are long enough for a match are stepped through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.word_hashes import PUNCTUATION, byte_table, hash_words, slices

WINDOW_WORDS = 10
# Characters of items that one automaton holds; a larger benchmark is searched in several passes.
ITEM_CHARS = 2_000_000
WORDS = byte_table(PUNCTUATION, fold_case=True)
MARKED = "doc_id bigint, text string, marks binary, items array<string>, n_words bigint, n_hit bigint"


class ItemAutomaton:
    """Suffix automaton of several word sequences that knows which items hold each window."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: list[set[str]] = [set()]
        self.short: dict[int, set[str]] = {}

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        self.items.append(set())
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence at `last` with one more word."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1)
        p = last
        while new is not None and p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p < 0:
            return new
        q = self.next[p][word]
        if self.length[q] != self.length[p] + 1:
            clone = self._state(self.length[p] + 1, like=q)
            self.link[q] = clone
            while p >= 0 and self.next[p].get(word) == q:
                self.next[p][word] = clone
                p = self.link[p]
            q = clone
        if new is None:
            return q
        self.link[new] = q
        return new

    def add(self, words: list[int], item: str) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)
        if 0 < len(words) < self.window:
            self.short.setdefault(state, set()).add(item)

    def finish(self, sequences: list[tuple[list[int], str]]) -> None:
        """Gives each state that ends a window its items; states are complete only now."""
        for words, item in sequences:
            state = 0
            for word in words:
                state = self.next[state][word]
                self.items[state].add(item)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= self.window:
                self.items[self.link[state]] |= self.items[state]

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of `words` inside occurrences of windows, and the items of those windows."""
        spans, items = [], set()
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= self.window:
                spans.append((i + 1 - matched, i + 1))
                holder = state
                while self.length[self.link[holder]] >= self.window:
                    holder = self.link[holder]
                items |= self.items[holder]
            holder = state if self.short else 0
            while holder > 0:
                if holder in self.short and self.length[holder] <= matched:
                    spans.append((i + 1 - self.length[holder], i + 1))
                    items |= self.short[holder]
                holder = self.link[holder]
        return spans, items


def item_automaton(texts: list[str | None], ids: list[str], window: int) -> tuple[np.ndarray, ItemAutomaton, int]:
    """Sorted hashes of the items' words, the automaton, and the length of its shortest window."""
    words = hash_words(pa.array(texts, pa.string()), WORDS)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    sequences = [(numbers[a:b].tolist(), ids[i]) for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)) if b > a]
    automaton = ItemAutomaton(window)
    for sequence, item in sequences:
        automaton.add(sequence, item)
    automaton.finish(sequences)
    return vocabulary, automaton, min([window, *(len(s) for s, _ in sequences)])


def mark_benchmark_words(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, item_chars: int = ITEM_CHARS) -> DataFrame:
    """Which words of each document lie in a passage that a benchmark item has too.

    `docs` has doc_id (bigint) and text, `items` has item_id and text. Words are runs of letters,
    digits and non-ASCII characters, compared without regard to ASCII case. A window is `window`
    consecutive item words, or a whole shorter item. The result has doc_id, text, marks (one bit
    a word, packed), items (ids of the items whose windows occur, in string order), n_words and
    n_hit. Null or empty texts have no words; items without id or words match nothing.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + size // item_chars
    marked = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("marks"), F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(item_automaton([r.text for r in rows], [r.item_id for r in rows], window))

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, automaton, shortest = shared.value
            for batch in slices(batches):
                yield _marked(batch, vocabulary, automaton, shortest)

        marked = marked.select("doc_id", "text", "marks", "items").mapInArrow(mark, MARKED)
    return marked


def _marked(batch: pa.RecordBatch, vocabulary: np.ndarray, automaton: ItemAutomaton, shortest: int) -> pa.RecordBatch:
    words = hash_words(batch.column("text"), WORDS)
    numbers = np.searchsorted(vocabulary, words.hashes)
    known = np.zeros(len(numbers), bool)
    if len(vocabulary):
        known = vocabulary[np.minimum(numbers, len(vocabulary) - 1)] == words.hashes
    hit = np.zeros(len(numbers), bool)
    found = [set(x or ()) for x in batch.column("items").to_pylist()]
    for i, bits in enumerate(batch.column("marks").to_pylist()):
        if bits:
            a, b = words.bounds[i], words.bounds[i + 1]
            hit[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    # Runs of item words inside one text.
    joined = np.zeros(len(known) + 1, bool)
    joined[1:-1] = known[1:] & known[:-1]
    joined[words.bounds] = False
    starts = np.flatnonzero(known & ~joined[:-1])
    ends = np.flatnonzero(known & ~joined[1:]) + 1
    long_enough = ends - starts >= shortest
    starts, ends = starts[long_enough], ends[long_enough]
    owners = np.searchsorted(words.bounds, starts, side="right") - 1
    for a, b, i in zip(starts.tolist(), ends.tolist(), owners.tolist(), strict=True):
        spans, items = automaton.scan(numbers[a:b].tolist())
        found[i] |= items
        for s, e in spans:
            hit[a + s : a + e] = True
    total = np.r_[0, np.cumsum(hit)][words.bounds]
    n_hit = np.diff(total)
    marks = [np.packbits(hit[a:b]).tobytes() if n else None for a, b, n in zip(words.bounds[:-1], words.bounds[1:], n_hit, strict=True)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text"), pa.array(marks, pa.binary()),
         pa.array([sorted(x) for x in found], pa.list_(pa.string())),
         pa.array(np.diff(words.bounds), pa.int64()), pa.array(n_hit, pa.int64())],
        names=["doc_id", "text", "marks", "items", "n_words", "n_hit"],
    )


def remove_marked(marked: DataFrame, max_share: float) -> DataFrame:
    """Texts without their marked passages; rows with more than `max_share` of their words marked go.

    The text around a passage stays as it is. Returns doc_id and text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            words = hash_words(batch.column("text"), WORDS)
            for i, bits in enumerate(batch.column("marks").to_pylist()):
                if bits:
                    a, b = words.bounds[i], words.bounds[i + 1]
                    hit = np.r_[0, np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a), 0].astype(np.int8)
                    change = np.diff(hit)
                    body = texts[i].encode()
                    base = int(words.start[a]) - _leading(body, words, a)
                    kept, at = [], 0
                    for s, e in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1), strict=True):
                        kept.append(body[at : words.start[a + s] - base])
                        at = words.end[a + e - 1] - base
                    texts[i] = b"".join([*kept, body[at:]]).decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kept = marked.where(F.col("n_hit") <= max_share * F.col("n_words"))
    return kept.select("doc_id", "text", "marks").mapInArrow(cut, "doc_id bigint, text string")


def _leading(body: bytes, words, first: int) -> int:
    """Bytes of `body` ahead of its first word, which is number `first` of the batch."""
    return int(np.flatnonzero(WORDS[np.frombuffer(body, np.uint8)])[0])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the benchmark has too, and which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return mark_benchmark_words(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
