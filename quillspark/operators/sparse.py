"""Sparse `key:value` samples: long pairs, vocabulary, index lookup and sparse vectors.

Everything stays sparse: one row per (sample, key), never a dense row per sample. Copies of a
sample (equal `row_id`) collapse in the same grouping that applies "last repeat wins".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.functions.kv import ZERO_SPELLINGS, is_number, kv_key, kv_raw, kv_token, kv_value, malformed_tokens
from quillspark.functions.packed import SLOT_NUMBER, split_slots
from quillspark.operators.metrics import auc_ks_from_points, score_points
from quillspark.operators.ordering import with_position
from quillspark.session import bounded_broadcast, checkpointed

# Largest vocabulary that is broadcast to the lookup join.
VOCAB_BROADCAST_ROWS = 5_000_000
# Keys that one task sorts, on average, when a vocabulary is numbered.
RANGE_KEYS = 100_000


def distinct_samples(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per sample id; rows sharing an id are verbatim copies."""
    return df.dropDuplicates([id_col])


def kv_pairs(df: DataFrame, text_col: str = "libsvm_feature", keep: tuple = ("row_id",)) -> DataFrame:
    """Every `key:value` token as it stands, repeats included: `keep`, its place `pos`, `key` and `raw`.

    Tokens are split on every single space; those with exactly one colon are pairs. NULL or empty strings give no rows.
    """
    tokens = df.select(*keep, F.posexplode(F.split(F.col(text_col), " ", -1)).alias("pos", "tok")).where(kv_token(F.col("tok")))
    return tokens.select(*keep, "pos", kv_key(F.col("tok")).alias("key"), kv_raw(F.col("tok")).alias("raw"))


def parse_kv_features(
    df: DataFrame, id_col: str = "row_id", text_col: str = "libsvm_feature", keep: tuple = ()
) -> DataFrame:
    """One row per (sample, key) with the raw value of the key's last occurrence.

    Grouping by (sample, key) both applies "last repeat wins" and drops the copies of repeated samples, in one
    shuffle with map-side combining.
    """
    return kv_pairs(df, text_col, (id_col, *keep)).groupBy(id_col, *keep, "key").agg(F.max_by("raw", "pos").alias("raw"))


def encode_kv_values(pairs: DataFrame, strict: bool = True) -> DataFrame:
    """Numeric values of parsed pairs: `0`/`0.0` become 1e-6, other zeros drop out.

    Non-numeric text fails the job when `strict`, and is dropped otherwise.
    """
    return pairs.withColumn("value", kv_value(F.col("raw"), strict)).where(F.col("value").isNotNull()).drop("raw")


def feature_vocabulary(pairs: DataFrame) -> DataFrame:
    """Distinct keys of `pairs`, repeated or not, in code-point order, numbered from 0 without gaps: `(key, idx)`."""
    # Stored first: sorting by ranges reads its input twice. A usual vocabulary fits one range.
    keys = checkpointed(pairs.select("key").distinct())
    numbered = with_position(keys, ["key"], out_col="idx", ranges=1 + keys.count() // RANGE_KEYS)
    return numbered.select("key", F.col("idx").cast("int").alias("idx"))


def _known(samples: DataFrame, vocabulary: DataFrame, id_col: str, keep: tuple, held: Column) -> DataFrame:
    """The last `held` of each sample and known key with the key's `idx`, and a row without `idx` for each sample, so that none is lost.

    `held` is made of a pair's `raw` text. Keys are looked up first, so that grouping handles numbers and no key texts.
    """
    pairs = kv_pairs(samples, keep=(id_col, *keep)).join(bounded_broadcast(vocabulary, VOCAB_BROADCAST_ROWS), "key")
    known = pairs.select(id_col, *keep, "idx", "pos", held.alias("held")).groupBy(id_col, *keep, "idx").agg(F.max_by("held", "pos").alias("held"))
    return known.unionByName(samples.select(id_col, *keep), allowMissingColumns=True)


def join_vocabulary(samples: DataFrame, vocabulary: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Per sample, its known `(idx, raw)` pairs sorted by index; a sample with none keeps `[]`."""
    known = _known(samples, vocabulary, id_col, (), F.col("raw"))
    entry = F.when(F.col("idx").isNotNull(), F.struct(F.col("idx").cast("int").alias("idx"), F.col("held").alias("raw")))
    return known.groupBy(id_col).agg(F.array_sort(F.collect_list(entry)).alias("pairs"))


def sparse_vectors(
    samples: DataFrame, vocabulary: DataFrame, id_col: str = "row_id", strict: bool = False, keep: tuple = ()
) -> DataFrame:
    """Per sample, a vocabulary-wide sparse vector as `size`, ascending `indices` and `values`.

    Values follow `encode_kv_values`; in the default drop mode a bad value never fails the job.
    Samples with no known key get empty arrays.
    """
    size = vocabulary.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    # A bad value fails the job only if no later one replaces it, so texts stay texts until then.
    known = _known(samples, vocabulary, id_col, keep, F.col("raw") if strict else kv_value(F.col("raw"), strict=False))
    value = F.when(F.col("idx").isNotNull(), kv_value(F.col("held"), strict)) if strict else F.col("held")
    entry = F.when(value.isNotNull(), F.struct(F.col("idx").cast("int").alias("i"), value.alias("v")))
    grouped = known.groupBy(id_col, *keep).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return grouped.select(
        id_col,
        *keep,
        F.lit(int(size)).alias("size"),
        F.transform("_e", lambda e: e["i"]).alias("indices"),
        F.transform("_e", lambda e: e["v"]).alias("values"),
    )


def holdout_flag(row_id: Column, seed: int, share_mod: int = 10) -> Column:
    """True for about 1/`share_mod` of ids: the first 8 hex digits of md5(`seed:row_id`) divide evenly.

    The flag depends only on the id and the seed, so it is stable under any partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % share_mod) == 0


def kv_key_stats(samples: DataFrame) -> DataFrame:
    """Per key: samples having it and how its values are spelled; malformed tokens on a NULL-key row."""
    pairs = parse_kv_features(samples)
    zero_literal = F.col("raw").isin(*ZERO_SPELLINGS)
    numeric = is_number(F.col("raw"))
    per_key = pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(zero_literal).alias("zero_literal"),
        F.count_if(~zero_literal & numeric & (F.col("raw").try_cast("double") == 0.0)).alias("other_zero"),
        F.count_if(~numeric).alias("non_numeric"),
        F.lit(0).cast("bigint").alias("malformed"),
    )
    bad = samples.agg(F.coalesce(F.sum(malformed_tokens(F.col("libsvm_feature"))), F.lit(0)).alias("malformed"))
    bad_row = bad.select(
        F.lit(None).cast("string").alias("key"),
        F.lit(0).cast("bigint").alias("samples"),
        F.lit(0).cast("bigint").alias("zero_literal"),
        F.lit(0).cast("bigint").alias("other_zero"),
        F.lit(0).cast("bigint").alias("non_numeric"),
        F.col("malformed").cast("bigint").alias("malformed"),
    )
    return per_key.unionByName(bad_row)


def screen_keys(training: DataFrame) -> DataFrame:
    """How well each key's value alone separates the labels: `key, samples, positives, auc, ks`.

    `training` has row_id, libsvm_feature and a known label; copies of a row_id count once. A row
    without the key, or whose value drops out, has value 0 for it. These rows are never built: what
    a key's pairs leave of each label's total is its number of zeros. The table is read twice and reduced to one
    row per (key, value), so a key that every row has costs no more than others.
    """
    rows = distinct_samples(training.select("row_id", "label"))
    total = rows.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).first()
    pairs = parse_kv_features(training, keep=("label",))
    value = F.coalesce(kv_value(F.col("raw"), strict=False), F.lit(0.0))
    present = checkpointed(score_points(pairs.withColumn("value", value), ["key"], score_col="value"))
    absent = present.groupBy("key").agg((F.lit(total["pos"]) - F.sum("pos")).alias("pos"), (F.lit(total["neg"]) - F.sum("neg")).alias("neg"))
    absent = absent.where("pos + neg > 0").select("key", F.lit(0.0).alias("score"), "pos", "neg")
    points = present.unionByName(absent).groupBy("key", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    kept = F.col("score") != 0
    counts = present.groupBy("key").agg(
        F.sum(F.when(kept, F.col("pos") + F.col("neg")).otherwise(0)).alias("samples"),
        F.sum(F.when(kept, F.col("pos")).otherwise(0)).alias("positives"),
    )
    return counts.join(auc_ks_from_points(checkpointed(points), ["key"]), "key")


def packed_tokens(source: Column, features: Column) -> Column:
    """`source_num{i}:value` for every slot of a packed string that is a number; none for NULL."""
    slots = F.transform(split_slots(features), lambda s: F.trim(s, F.lit(" ")))
    named = F.transform(slots, lambda s, i: F.when(s.rlike(SLOT_NUMBER), F.concat(source, F.lit("_num"), i.cast("string"), F.lit(":"), s)))
    return F.array_compact(F.coalesce(named, F.array().cast("array<string>")))


def join_tokens(order: Column, tokens: Column) -> Column:
    """Aggregate: the groups' token lists in `order`, as one text with single spaces."""
    lists = F.array_sort(F.collect_list(F.struct(order.alias("order"), tokens.alias("tokens"))))
    return F.array_join(F.flatten(F.transform(lists, lambda x: x["tokens"])), " ")
