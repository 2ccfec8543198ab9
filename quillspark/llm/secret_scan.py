"""Secrets in texts: credential patterns, and random-looking strings by character Markov models.

Everything runs as DataFrame functions. Patterns give the certain finds. Two first-order Markov
models, one of random strings and one of ordinary identifiers, then score every other long
token; the mean log-likelihood ratio of its character pairs says which of the two it resembles.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 8
# Kinds of finds in the order in which finds at the same place are listed. A key or hash that is
# long enough is the whole run of its characters, so the length can stand in the pattern.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
SPANS = "array<struct<start:int,kind:int,end:int>>"
# Documents with finds, and as many others, that the models learn from.
TRAINING_ROWS = 2000
# Mean log-likelihood ratio a character pair from which a token counts as random.
LEAST_RATIO = 0.5


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end) in code points.

    The text between the matches, which splitting by the same pattern gives, places them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(F.length(a).alias("gap"), F.length(b).alias("size")))
    start = lambda acc, x: acc["at"] + x["gap"]
    placed = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS).alias("spans")),
        lambda acc, x: F.struct(
            (start(acc, x) + x["size"]).alias("at"),
            F.concat(F.coalesce(acc["spans"], F.array().cast(SPANS)), F.array(F.struct(
                start(acc, x).alias("start"), F.lit(kind).alias("kind"), (start(acc, x) + x["size"]).alias("end")
            ))).alias("spans"),
        ),
    )["spans"]
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Finds of all patterns, ordered by start, then kind."""
    value_lengths = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), F.length)
    kinds = [_matches(text, pattern, i) for i, pattern in enumerate(PATTERNS.values())]
    kinds[0] = F.filter(kinds[0], lambda x, i: F.element_at(value_lengths, i + 1) >= LEAST_VALUE)
    return F.array_sort(F.concat(*kinds))


def _pairs(word: Column) -> Column:
    """Codes of neighbouring characters of an ASCII word, as 128 * first + second."""
    n = F.length(word)
    return F.when(n > 1, F.transform(F.sequence(F.lit(1), n - 1), lambda i: 128 * F.ascii(word.substr(i, F.lit(1))) + F.ascii(word.substr(i + 1, F.lit(1)))))


def train_ratios(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> list[float]:
    """Log-likelihood ratio, random string over identifier, for each character pair.

    The samples label themselves: values found by the patterns are random strings, ASCII words
    of six letters or more are identifiers. At most `training_rows` documents with finds and as many
    others are read for them, those with the smallest id hashes. The ratio of pair
    (a, b) stands at place 128 * a + b and compares the chances of b after a.
    """
    docs = docs.select(F.xxhash64("doc_id").alias("place"), "text").where("text is not null")
    has_find = reduce(lambda a, b: a | b, [F.col("text").rlike(p) for p in PATTERNS.values()])
    some = docs.where(has_find).orderBy("place").limit(training_rows)
    others = docs.orderBy("place").limit(training_rows)
    values = F.concat(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), *(F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (PATTERNS["access"], PATTERNS["hex"]))
    )
    samples = (
        some.select(F.lit(1).alias("random"), F.explode(values).alias("word")).where(F.length("word") >= LEAST_VALUE)
        .unionByName(others.select(F.lit(0).alias("random"), F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_]{6,}\b"), F.lit(0))).alias("word")))
    )
    counted = samples.select("random", F.explode(_pairs(F.col("word"))).alias("pair")).groupBy("pair").agg(
        F.sum("random").alias("random"), F.sum(1 - F.col("random")).alias("plain")
    ).collect()
    counts = {r.pair: (r.random, r.plain) for r in counted}
    letters = [i for i in range(128) if chr(i).isalnum() or chr(i) in "+/_=-."]
    # Before any pair is seen, all characters are as likely in random strings, and each has its overall share in identifiers.
    ends = [1 + sum(counts.get(128 * a + b, (0, 0))[1] for a in letters) for b in letters]
    ratios = [0.0] * 128 * 128
    for a in letters:
        own = [counts.get(128 * a + b, (0, 0)) for b in letters]
        random, plain = (sum(x[k] for x in own) + len(letters) for k in (0, 1))
        for b, (r, p), end in zip(letters, own, ends, strict=True):
            prior = len(letters) * end / sum(ends)
            ratios[128 * a + b] = round(math.log((r + 1) / random) - math.log((p + prior) / plain), 4)
    return ratios


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """doc_id, base (pattern finds) and added (random-looking tokens) for every row of `docs`.

    Both are arrays of (start, kind, end) in code points, kind being a place in `KINDS`, ordered by
    start. Tokens of twenty or more characters that touch no pattern find are judged. Null
    and empty texts have no finds; repeated rows stay repeated.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select("doc_id", "text", pattern_spans(F.col("text")).alias("base"))
    candidates = _matches(F.col("text"), CANDIDATE, len(PATTERNS))

    def random_looking(x: Column) -> Column:
        pairs = _pairs(F.substring("text", x["start"] + 1, x["end"] - x["start"]))
        total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.element_at(table, p + 1))
        return total >= least_ratio * F.size(pairs)

    free = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    return found.select("doc_id", "base", F.filter(candidates, lambda x: free(x) & random_looking(x)).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"])), ",")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds in every document: counts by pattern, a digest of the pattern finds, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs, train_ratios(docs))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
