"""Sparse-sample jobs: parsing, vocabulary, vectors, classifier training, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.dates import comparison_months
from quillspark.operators import model as MD
from quillspark.operators import sparse as S
from quillspark.operators.drift import psi_for_runs, psi_label
from quillspark.operators.features import width_histogram
from quillspark.operators.metrics import auc_ks
from quillspark.operators.quantiles import edges_from_value_counts
from quillspark.plans.common import DEFAULT_DS_LEN, DEFAULT_DS_START, log, table
from quillspark.plans.metrics import evaluation_report
from quillspark.session import checkpointed, scratch_path

SEED = 42


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "kv_samples")


def training_rows(samples: DataFrame) -> DataFrame:
    """Training samples: `sample_set` is `train` and the label is known (copies included)."""
    return samples.where((F.col("sample_set") == "train") & F.col("label").isNotNull())


def parse_kv_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct sample and key, the key's last value winning."""
    return S.parse_kv_features(_samples(spark, tables_dir))


def encode_kv_values(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Numeric values of every (sample, key); drop mode by default."""
    return S.encode_kv_values(parse_kv_features(spark, tables_dir), strict=strict)


def kv_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, occurrences and value spellings, plus the count of malformed tokens."""
    return S.kv_key_stats(S.distinct_samples(_samples(spark, tables_dir)))


def kv_key_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and KS of each training key's value alone, to choose features before a model is trained."""
    return S.screen_keys(training_rows(_samples(spark, tables_dir)))


def vocabulary_of(samples: DataFrame) -> DataFrame:
    """The training vocabulary, stored once in the checkpoint folder: every later step reads it."""
    return checkpointed(S.feature_vocabulary(S.kv_pairs(training_rows(samples), keep=())))


def feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys of the training samples in code-point order, numbered from 0."""
    return vocabulary_of(_samples(spark, tables_dir))


def join_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known `(idx, raw)` pairs of every distinct evaluation sample."""
    samples = _samples(spark, tables_dir)
    vocab = vocabulary_of(samples)
    evals = samples.where(F.col("sample_set") == "eval")
    return S.join_vocabulary(evals, vocab)


def sparse_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vocabulary-wide sparse vector for every distinct sample."""
    samples = _samples(spark, tables_dir)
    return S.sparse_vectors(samples, vocabulary_of(samples))


def train_validation_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded hold-out flag of every distinct training sample."""
    rows = S.distinct_samples(training_rows(_samples(spark, tables_dir)))
    return rows.select("row_id", S.holdout_flag(F.col("row_id"), seed).alias("held_out"))


def fit_bundle(
    spark: SparkSession, tables_dir: str, seed: int = SEED, strict: bool = False, max_rounds: int | None = None
):
    """Bundle and hold-out of the training samples; `max_rounds` limits boosting, which otherwise ends by patience.

    Values that are not numbers are dropped; with `strict` they fail the job.
    """
    samples = _samples(spark, tables_dir)
    train = training_rows(samples)
    return MD.train_classifier(train, vocabulary_of(samples), seed=seed, max_rounds=max_rounds, strict=strict)


def train_classifier(
    spark: SparkSession, tables_dir: str, seed: int = SEED, bundle_path: str | None = None,
    strict: bool = False, max_rounds: int | None = None,
) -> DataFrame:
    """Fit the classifier, save the bundle, and score the held-out rows it never saw."""
    bundle, held = fit_bundle(spark, tables_dir, seed, strict, max_rounds)
    path = bundle_path or scratch_path(spark, "model_bundle")
    bundle.save(path)
    return bundle.predict(held).select("row_id", F.col("label").cast("int").alias("label"), "score")


def early_stopping_rounds(
    spark: SparkSession, tables_dir: str, seed: int = SEED, strict: bool = False, max_rounds: int | None = None
) -> DataFrame:
    """Validation AUC of every boosting round and the round chosen (patience 100).

    The chosen model is the first `round` trees of the fitted ensemble, which is what a refit to
    that round gives.
    """
    bundle, _held = fit_bundle(spark, tables_dir, seed, strict, max_rounds)
    rows = [(r, a, r == bundle.rounds) for r, a in enumerate(bundle.validation_auc, start=1)]
    return spark.createDataFrame(rows, "round int, validation_auc double, chosen boolean")


def score_rows(
    spark: SparkSession, tables_dir: str, seed: int = SEED, bundle_path: str | None = None,
    strict: bool = False, max_rounds: int | None = None,
) -> DataFrame:
    """Score every sample row with a saved bundle (fitted and saved first when no path is given)."""
    if bundle_path is None:
        bundle, _held = fit_bundle(spark, tables_dir, seed, strict, max_rounds)
        bundle_path = scratch_path(spark, "model_bundle")
        bundle.save(bundle_path)
    bundle = MD.ModelBundle.load(spark, bundle_path)
    return MD.score_samples(bundle, _samples(spark, tables_dir))


def model_job(
    spark: SparkSession, tables_dir: str, seed: int = SEED, out_path: str | None = None,
    strict: bool = True, max_rounds: int | None = None,
) -> DataFrame:
    """Train, save the bundle, score the evaluation rows and write their AUC/KS report.

    Values that are not numbers fail the job, unless `strict` is off.

    Returns the scored evaluation rows (repeats kept). The bundle is at `<out>/bundle`, the
    scores at `<out>/scores` and the segment and macro report at `<out>/report`.
    """
    out = out_path or scratch_path(spark, "model_job")
    bundle, _held = fit_bundle(spark, tables_dir, seed, strict, max_rounds)
    bundle.save(f"{out}/bundle")
    reloaded = MD.ModelBundle.load(spark, f"{out}/bundle")
    evals = _samples(spark, tables_dir).where(F.col("sample_set") == "eval")
    scored = MD.score_samples(reloaded, evals).select("row_id", "test_type", "label", "score")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    stored = spark.read.schema("row_id bigint, test_type string, label int, score double").parquet(f"{out}/scores")
    evaluation_report(stored).write.mode("overwrite").parquet(f"{out}/report")
    return stored


def model_job_dropping_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`model_job` for samples with values that are not numbers, which are dropped."""
    return model_job(spark, tables_dir, strict=False)


def model_decay_job(
    spark: SparkSession, tables_dir: str, cutoff: int = 202412, seed: int = SEED, bundle_path: str | None = None, max_rounds: int | None = None
) -> DataFrame:
    """Train on the months up to `cutoff`, then AUC and KS of each later month, to decide when to retrain.

    Every labelled row after the cutoff is scored, whatever its set or segment; repeats count. The model and its
    vocabulary are saved together at `bundle_path`. Values that are not numbers are dropped.
    """
    samples = _samples(spark, tables_dir)
    known = samples.where(F.col("ds") <= int(cutoff))
    bundle, _held = MD.train_classifier(training_rows(known), vocabulary_of(known), seed=seed, max_rounds=max_rounds, strict=False)
    bundle.save(bundle_path or scratch_path(spark, "model_bundle"))
    later = samples.where((F.col("ds") > int(cutoff)) & F.col("label").isNotNull())
    scored = checkpointed(MD.score_samples(bundle, later).select("ds", "label", "score"))
    months = scored.groupBy("ds").agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    return months.join(auc_ks(scored, ["ds"]), "ds").select("ds", "rows", "positives", "auc", "ks")


def kv_drift_job(
    spark: SparkSession, tables_dir: str, ds: int = 202407, ds_start: int = DEFAULT_DS_START, ds_len: int = DEFAULT_DS_LEN
) -> DataFrame:
    """PSI of every sparse key between month `ds` and each later month of the range, with deciles of month `ds`.

    Copies of a sample count once. A sample without a key, or whose value drops out, is missing for it: these
    are counted from the months' totals, never built. Keys without any value in these months have no rows.
    """
    comparisons = comparison_months(ds, ds_start, ds_len)
    rows = _samples(spark, tables_dir).where(F.col("ds").isin([int(ds), *comparisons]))
    totals = rows.select("ds", "row_id").distinct().groupBy("ds").agg(F.count("*").alias("total")).collect()
    pairs = S.encode_kv_values(S.parse_kv_features(rows, keep=("ds",)), strict=False)
    if not totals:
        return spark.createDataFrame([], "key string, psi_between string, psi_score double")
    present = checkpointed(pairs.groupBy(F.col("key").alias("feature"), "ds", "value").agg(F.count("*").alias("n")))
    held = present.groupBy("feature", "ds").agg(F.sum("n").alias("held"))
    months = F.array(*[F.struct(F.lit(r["ds"]).cast("bigint").alias("ds"), F.lit(r["total"]).alias("total")) for r in totals])
    every = present.select("feature").distinct().select("feature", F.inline(months))
    absent = every.join(held, ["feature", "ds"], "left").withColumn("n", F.col("total") - F.coalesce("held", F.lit(0)))
    absent = absent.where("n > 0").select("feature", "ds", F.lit(None).cast("double").alias("value"), "n")
    counts = checkpointed(present.unionByName(absent))
    edges = edges_from_value_counts(counts.where(F.col("ds") == int(ds)), ["feature"], count_col="n", store=False)
    runs = spark.createDataFrame([(int(ds), comparisons)], "base bigint, comparisons array<bigint>")
    psi = psi_for_runs(counts, runs, edges.select(F.lit(int(ds)).cast("bigint").alias("base"), "feature", F.col("edges").alias("bins")))
    return psi.select(F.col("feature").alias("key"), psi_label(int(ds), F.col("ds")).alias("psi_between"), F.col("psi").alias("psi_score"))


def packed_samples_job(spark: SparkSession, tables_dir: str, ds: int = 202501) -> DataFrame:
    """One sparse `key:value` sample per user from one month's packed features of all sources.

    A user's latest row of a source counts. Sources whose rows differ in width are logged and add nothing.
    """
    rows = table(spark, tables_dir, "feature_snapshots").where(F.col("ds") == int(ds))
    widths: dict[str, list] = {}
    for r in width_histogram(rows, ["source"]).collect():
        widths.setdefault(r["source"], []).append(r["width"])
    for source, found in widths.items():
        if len(found) > 1:
            log.warning("samples of %s without source %s: widths %s", ds, source, sorted(found))
    sound = F.col("source").isin([s for s, found in widths.items() if len(found) == 1])
    usable = F.when(sound & F.col("features").isNotNull(), F.struct("etl_time", "features"))
    latest = rows.groupBy("user_id", "source").agg(F.max(usable)["features"].alias("features"))
    return latest.groupBy("user_id").agg(S.join_tokens(F.col("source"), S.packed_tokens(F.col("source"), F.col("features"))).alias("libsvm_feature"))
