"""Toxic passages by maximum-scoring segment search.

Words get log-odds of standing in toxic documents, smoothed by Dirichlet priors: a word's prior
is what its first letters say, theirs is the rate of all words. A drift makes ordinary text score
below zero, so the segments of highest total score are passages dense in toxic words. Extreme-value
statistics tell how likely a clean text of the same length has such a segment by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.folds import held_out
from quillspark.llm.word_hashes import PUNCTUATION, byte_table, hash_words, prefix_hashes, slices

# Labelled documents that the model learns from at most.
TRAINING_ROWS = 20_000
STEM_BYTES = 4
# Strength of each prior, in documents.
PRIOR = 5.0
# Log-odds from which a word counts, and what every word loses.
LEAST_ODDS = 1.5
DRIFT = 0.5
# Segments with fewer expected chance occurrences are reported.
EXPECTED_BY_CHANCE = 0.05
WORDS = byte_table(PUNCTUATION, fold_case=True)
SCORED = "doc_id bigint, score double, passages array<struct<start:int,end:int,weight:double>>"


@dataclass
class ToxicModel:
    """Word and stem log-odds by sorted hash, and the calibration of segment scores."""

    words: np.ndarray
    word_odds: np.ndarray
    stems: np.ndarray
    stem_odds: np.ndarray
    decay: float = 1.0
    density: float = 1.0
    slope: float = 1.0
    offset: float = -4.0

    def word_scores(self, words) -> np.ndarray:
        """Each word's log-odds less the drift; its stem speaks for a word without odds of its own."""
        odds = _look_up(self.words, self.word_odds, words.hashes)
        unseen = np.flatnonzero(np.isnan(odds))
        odds[unseen] = _look_up(self.stems, self.stem_odds, prefix_hashes(words, WORDS, STEM_BYTES)[unseen])
        return np.nan_to_num(odds, nan=0.0) - DRIFT

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Minus the logarithm of the chance that a clean text of this length has segments so high."""
        expected = [self.density * n_words * math.exp(-self.decay * s) for _, _, s in segments]
        return sum(-math.log(-math.expm1(-max(e, 1e-300))) for e in expected if e < EXPECTED_BY_CHANCE) or (
            -math.log(-math.expm1(-max(min(expected), 1e-300))) if expected else 0.0
        )

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(min(self.slope * evidence + self.offset, 500), -500)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), np.nan)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.nan)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, total), in one pass over the positive scores.

    Each segment found so far keeps the running total before and after it. A new positive score
    joins the nearest earlier segment that starts lower, if that one also ends lower.
    """
    total = np.r_[0.0, np.cumsum(scores)]
    found: list[tuple[int, int, float, float]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, total[i], total[i + 1]
        keep = len(found)
        while keep:
            keep -= 1
            if found[keep][2] < low:
                if found[keep][3] >= high:
                    break
                start, low = found[keep][0], found[keep][2]
                del found[keep:]
        found.append((start, i + 1, low, high))
    return [(a, b, float(high - low)) for a, b, low, high in found]


def _segments(batch: pa.RecordBatch, model: ToxicModel) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
    words = hash_words(batch.column("text"), WORDS)
    scores = model.word_scores(words)
    hot = np.r_[0, np.cumsum(scores > 0)][words.bounds]
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        yield maximal_segments(scores[a:b]) if hot[i + 1] > hot[i] else [], int(b - a)


def count_words(labelled: DataFrame) -> DataFrame:
    """For each word the numbers of toxic and of all documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), WORDS)
            toxic = batch.column("toxic").to_numpy()[words.text_index()]
            _, once = np.unique(words.hashes * np.uint64(2654435761) + words.text_index().astype(np.uint64), return_index=True)
            hashes, first, group = np.unique(words.hashes[once], return_index=True, return_inverse=True)
            stems = prefix_hashes(words, WORDS, STEM_BYTES)[once][first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(stems.view(np.int64)),
                 pa.array(np.bincount(group, toxic[once], len(hashes))), pa.array(np.bincount(group, minlength=len(hashes)).astype(float))],
                names=["word", "stem", "toxic", "docs"],
            )

    counted = labelled.select("text", "toxic").mapInArrow(count, "word bigint, stem bigint, toxic double, docs double")
    return counted.groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicModel:
    """Learns from at most `training_rows` labelled documents, those with the smallest id hashes.

    `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1); null labels teach nothing,
    and of several labels of a document the highest counts. Without labels of both kinds every
    text scores low.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    # At most `training_rows` pairs of numbers, so a broadcast is safe at any size of the tables.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = count_words(labelled).cache()
    toxic, seen = counts.agg(F.sum("toxic"), F.sum("docs")).first()
    empty = np.zeros(0)
    model = ToxicModel(empty.astype(np.uint64), empty, empty.astype(np.uint64), empty)
    if not seen or not 0 < toxic < seen:
        return model
    rate = toxic / seen
    prior = F.lit(PRIOR)
    base = math.log(rate / (1 - rate))
    odds = lambda share: F.log(share / (1 - share)) - base
    stem_share = (F.sum("toxic") + prior * rate) / (F.sum("docs") + prior)
    stems = counts.groupBy("stem").agg(stem_share.alias("stem_share")).withColumn("stem_odds", odds(F.col("stem_share")))
    high_stems = stems.where(F.col("stem_odds") >= LEAST_ODDS)
    own = (F.col("toxic") + prior * F.coalesce("stem_share", F.lit(rate))) / (F.col("docs") + prior)
    words = counts.join(high_stems, "stem", "left").select("word", odds(own).alias("odds"), "stem_odds")
    words = words.where((F.col("odds") >= LEAST_ODDS) | F.col("stem_odds").isNotNull())
    model.stems, model.stem_odds = _sorted(high_stems.select("stem", "stem_odds").collect())
    model.words, model.word_odds = _sorted(words.select("word", "odds").collect())
    counts.unpersist()
    _calibrate(model, labelled)
    return model


def _sorted(rows: list) -> tuple[np.ndarray, np.ndarray]:
    keys = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([r[1] for r in rows], float)[order]


def _calibrate(model: ToxicModel, labelled: DataFrame) -> None:
    """Fits the chance statistics on clean documents, then the probability on all.

    In clean text the highest segment exceeds s with chance 1 - exp(-density * words * exp(-decay * s)).
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(_segments(batch, model))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for _, n in found], pa.int64()), pa.array([[x[2] for x in s] for s, _ in found], pa.list_(pa.float64()))],
                names=["toxic", "n_words", "heights"],
            )

    rows = labelled.select("text", "toxic").mapInArrow(measure, "toxic int, n_words bigint, heights array<double>").where("n_words > 0").collect()
    clean = [r for r in rows if not r.toxic]
    # Share of clean words with positive scores, and their mean height, fix the decay: the mean of exp(decay * score) is 1.
    n_words, heights = sum(r.n_words for r in clean), [h for r in clean for h in r.heights]
    share = (len(heights) + 0.5) / (n_words + 1)
    height = float(np.mean(heights)) if heights else LEAST_ODDS
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        excess = share * math.exp(min(middle * height, 700)) + (1 - share) * math.exp(-middle * DRIFT) - 1
        low, high = (low, middle) if excess > 0 else (middle, high)
    model.decay = max(low, 0.1)
    model.density = len(clean) / sum(r.n_words * math.exp(-model.decay * max(r.heights, default=0)) for r in clean)
    x = np.array([min(model.evidence([(0, 0, h) for h in r.heights], r.n_words), 50) for r in rows])
    y = np.array([r.toxic for r in rows], float)
    weight = np.array([0.0, math.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))])
    design = np.c_[x, np.ones(len(x))]
    for _ in range(30):  # Newton steps with a small ridge, which keeps separable samples finite
        p = 1 / (1 + np.exp(-design @ weight))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        weight = weight + np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * weight)
    model.slope, model.offset = float(weight[0]), float(weight[1])


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """Toxicity of every row of `docs` (doc_id and text): score from 0 to 1, and the toxic passages.

    A passage is a span of words (runs of letters, digits and non-ASCII characters) with its total
    weight. Null and empty texts have no passages and the lowest score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, passages = [], []
            for segments, n in _segments(batch, model):
                scores.append(model.probability(min(model.evidence(segments, n), 50)))
                passages.append([
                    {"start": a, "end": b, "weight": s} for a, b, s in segments
                    if model.density * n * math.exp(-model.decay * s) < EXPECTED_BY_CHANCE
                ])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, kind)], names=["doc_id", "score", "passages"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, SCORED)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
