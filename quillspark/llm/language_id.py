"""Language of documents by a byte convolutional network trained here.

Texts are cut into windows of fixed length. Filters of several widths run over a window's byte
embeddings, each filter's maximum goes into a softmax over the languages, and a document takes
the mean of its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quillspark.llm.folds import held_out
from quillspark.llm.word_hashes import slices

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# Labelled documents that the network learns from, one window of each.
TRAINING_ROWS = 6000
EPOCHS = 6
BATCH = 64
UNKNOWN = "und"


class ByteNetwork:
    """Embedding, convolutions of all WIDTHS in one product, maximum over places, softmax."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        wide, n = max(WIDTHS), FILTERS * len(WIDTHS)
        # A narrow filter has zeros for the bytes beyond its width.
        self.mask = np.zeros((wide, EMBEDDING, n), np.float32)
        for i, width in enumerate(WIDTHS):
            self.mask[:width, :, i * FILTERS : (i + 1) * FILTERS] = 1
        self.mask = self.mask.reshape(-1, n)
        self.languages = languages
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, 0.25, self.mask.shape) * self.mask,
            "bias": np.zeros(n),
            "out": rng.normal(0, 0.1, (n, len(languages))),
            "prior": np.zeros(len(languages)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        """For each place of each window the embeddings of the bytes that the widest filter sees."""
        wide = max(WIDTHS)
        embedded = self.weights["bytes"][np.pad(windows, ((0, 0), (0, wide - 1)))]
        embedded[np.pad(windows, ((0, 0), (0, wide - 1))) == 0] = 0
        n, size, step = len(windows), windows.shape[1], embedded.itemsize * EMBEDDING
        view = np.lib.stride_tricks.as_strided(embedded, (n, size, wide * EMBEDDING), (embedded.strides[0], step, embedded.itemsize))
        return view.reshape(n * size, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(windows), len(self.languages)), np.float32)
        for a in range(0, len(windows), BATCH):
            part = windows[a : a + BATCH]
            top = (self._columns(part) @ self.weights["filters"]).reshape(*part.shape, -1).max(axis=1)
            out[a : a + BATCH] = self._softmax(np.maximum(top + self.weights["bias"], 0))
        return out

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights["out"] + self.weights["prior"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(windows)
        columns = self._columns(windows)
        response = (columns @ w["filters"]).reshape(*windows.shape, -1)
        best = response.argmax(axis=1)
        features = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0] + w["bias"], 0)
        error = self._softmax(features)
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ w["out"].T) * (features > 0)
        seen = columns.reshape(n, windows.shape[1], -1)[np.arange(n)[:, None], best]
        to_bytes = (back[:, :, None] * w["filters"].T).reshape(*best.shape, max(WIDTHS), EMBEDDING)
        places = np.minimum(best[:, :, None] + np.arange(max(WIDTHS)), windows.shape[1] - 1)
        embedding = np.zeros_like(w["bytes"])
        np.add.at(embedding, windows[np.arange(n)[:, None, None], places], to_bytes)
        return {
            "bytes": embedding, "filters": np.einsum("bf,bfc->cf", back, seen) * self.mask, "bias": back.sum(axis=0),
            "out": features.T @ error, "prior": error.sum(axis=0),
        }

    def train(self, windows: np.ndarray, labels: np.ndarray, rate: float = 0.01, seed: int = 7) -> None:
        """Minimises cross-entropy with Adam."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(windows))
            for a in range(0, len(order), BATCH):
                step += 1
                own = order[a : a + BATCH]
                for k, g in self._gradients(windows[own], labels[own]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts' bytes in zero-padded windows, and each text's number of windows."""
    column = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    windows = np.zeros(counts.sum() * WINDOW_BYTES, np.uint8)
    first = (np.cumsum(counts) - counts) * WINDOW_BYTES
    windows[np.arange(len(data)) + np.repeat(first - (offsets[:-1] - offsets[0]), lengths)] = data
    return windows.reshape(-1, WINDOW_BYTES), counts


def fit_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """A network for the values of `lang`, from at most `training_rows` rows of doc_id, text and lang.

    The rows are those with the smallest hashes of their ids, and each gives a window from a
    random place of its text. None if no row has both a text and a language.
    """
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(1)))
    candidates = docs.where("lang is not null and length(text) > 0").select(
        "lang", F.xxhash64("doc_id").alias("place"), F.substring("text", start.cast("int"), F.lit(WINDOW_BYTES)).alias("text")
    )
    # Only hashes below a limit that leaves about twice the wanted rows are sorted, however large the table is.
    share = 2 * training_rows / max(1, docs.where("lang is not null").count())
    while True:
        near = candidates.where(F.col("place") < int(2**64 * share) - 2**63) if share < 1 else candidates
        rows = near.orderBy("place").limit(training_rows).collect()
        if len(rows) == training_rows or share >= 1:
            break
        share *= 4
    if not rows:
        return None
    network = ByteNetwork(sorted({r.lang for r in rows}))
    windows, counts = cut_windows(pa.array([r.text for r in rows], pa.string()))
    labels = np.repeat([network.languages.index(r.lang) for r in rows], counts)
    network.train(windows, labels)
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep`, lang_pred and score (0 to 1) of every row of `docs`, which has text.

    Null texts and texts without a letter get `und` with score 0, as do all texts if there is no
    network. Whole texts count, however long; repeated rows stay repeated.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & (network is not None)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if known.any():
                windows, counts = cut_windows(batch.column("text").filter(pa.array(known)))
                weighted = network.probabilities(windows) * (windows != 0).sum(axis=1, keepdims=True)
                votes = np.add.reduceat(weighted.astype(np.float64), np.cumsum(counts) - counts)
                names[known] = np.array(network.languages, object)[votes.argmax(axis=1)]
                scores[known] = np.minimum(votes.max(axis=1) / votes.sum(axis=1), 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(scores)], names=[*keep, "lang_pred", "score"]
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = docs.select(*keep)
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*dict.fromkeys([*keep, "text"]), has_letter.alias("has_letter")).mapInArrow(predict, schema)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
