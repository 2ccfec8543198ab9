"""Feature-drift jobs over the packed snapshot table and the stored edges.

Every function takes the Spark session and the folder holding the input tables, plus its own
parameters, and returns a DataFrame. The step functions (`bin_counts`, `bin_shares`, ...) expose
the intermediate tables of the drift report for inspection; `psi_job` and its relatives write
the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.dates import add_months_to_key, comparison_months
from quillspark.functions.packed import split_slots
from quillspark.operators import drift as D
from quillspark.operators.features import (
    FeatureWidthError,
    check_single_width,
    counts_at_width,
    expand_feature_columns as _expand,
    long_features,
    modal_widths_of,
    slot_value_counts,
    width_histogram,
    width_table,
)
from quillspark.operators.quantiles import edges_from_value_counts
from quillspark.plans.common import (
    DEFAULT_DS,
    DEFAULT_DS_LEN,
    DEFAULT_DS_START,
    DEFAULT_SOURCE,
    log,
    table,
)
from quillspark.session import bounded_broadcast, checkpointed, scratch_path
from quillspark.sources import scans
from quillspark.sources.sinks import read_psi_report, sink_bin_edges, sink_psi_report

# Features per batch when a report is assembled from feature subsets.
FEATURE_BATCH = 16
# Rows the quick width check of the drift job looks at.
WIDTH_SAMPLE_ROWS = 1000
# Decimals at which PSI scores are compared when features are ranked.
RANK_DECIMALS = 12


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feature_snapshots")


def _edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "quantile_edges")


# ---------------------------------------------------------------------------------------------
# Scans, reshaping and width checks


def split_packed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with its packed string split into slots, empty slots kept."""
    snaps = _snapshots(spark, tables_dir)
    return snaps.select("user_id", "ds", "source", split_slots(F.col("features")).alias("slots"))


def source_width(snaps: DataFrame, source: str) -> int:
    """Most common slot count of a source's non-NULL rows (ties: the smaller); one small collect."""
    rows = snaps.where(F.col("source") == F.lit(source))
    hist = width_histogram(rows).orderBy(F.desc("rows"), F.asc("width")).limit(1).collect()
    if not hist:
        raise FeatureWidthError(f"source {source!r} has no rows with features")
    return int(hist[0]["width"])


def expand_feature_columns(spark: SparkSession, tables_dir: str, source: str = "geo") -> DataFrame:
    """Wide integer columns `num0..num{w-1}` of one source, `w` its most common width."""
    snaps = _snapshots(spark, tables_dir)
    width = source_width(snaps, source)
    return _expand(snaps.where(F.col("source") == F.lit(source)), width)


def unpivot_features(spark: SparkSession, tables_dir: str, source: str = "geo") -> DataFrame:
    """Long rows `(ds, feature, value)` of one source: exactly `w` rows per input row, NULLs kept."""
    snaps = _snapshots(spark, tables_dir)
    width = source_width(snaps, source)
    return long_features(snaps.where(F.col("source") == F.lit(source)), width)


def filter_periods(
    spark: SparkSession,
    tables_dir: str,
    periods: tuple[str, ...] = ("20240101", "20240229", "20250630"),
    date_col: str = "ds",
) -> DataFrame:
    """Scored rows whose period column equals one of the given periods (as text)."""
    scores = table(spark, tables_dir, "model_scores")
    return scores.where(F.col(date_col).cast("string").isin(list(periods)))


def feature_width_check(
    spark: SparkSession, tables_dir: str, ds: int = DEFAULT_DS, source: str = DEFAULT_SOURCE, strict: bool = True
) -> DataFrame:
    """Slot-count histogram of one month and source; raises unless exactly one width occurs."""
    rows = scans.scan_feature_snapshot(_snapshots(spark, tables_dir), ds, source)
    if strict:
        check_single_width(rows)
    return width_histogram(rows).select(F.col("width").cast("int"), F.col("rows").cast("bigint"))


def sampled_width_check(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source: str = DEFAULT_SOURCE,
    ds_start: int = DEFAULT_DS_START,
    ds_len: int = DEFAULT_DS_LEN,
    sample_rows: int = WIDTH_SAMPLE_ROWS,
) -> DataFrame:
    """Width histogram of at most `sample_rows` rows of the months a drift report reads.

    A quick guard only: ragged rows beyond the sample go unnoticed, which is why `psi_job`
    checks the whole base month instead.
    """
    months = [ds, *comparison_months(ds, ds_start, ds_len)]
    rows = scans.scan_feature_months(_snapshots(spark, tables_dir), months, source)
    sample = checkpointed(rows.select("features").limit(sample_rows))
    check_single_width(sample)
    return width_histogram(sample).select(F.col("width").cast("int"), F.col("rows").cast("bigint"))


def width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot-count histogram of every (ds, source), with `passes` when the partition has one width."""
    hist = width_histogram(_snapshots(spark, tables_dir), ["ds", "source"])
    widths = F.count(F.lit(1)).over(Window.partitionBy("ds", "source"))
    return hist.select(
        "ds", "source", F.col("width").cast("int"), F.col("rows").cast("bigint"), (widths == 1).alias("passes")
    )


def scan_feature_snapshot(
    spark: SparkSession, tables_dir: str, ds: int = DEFAULT_DS, source: str = DEFAULT_SOURCE
) -> DataFrame:
    return scans.scan_feature_snapshot(_snapshots(spark, tables_dir), ds, source)


def scan_feature_months(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source: str = DEFAULT_SOURCE,
    ds_start: int = DEFAULT_DS_START,
    ds_len: int = DEFAULT_DS_LEN,
) -> DataFrame:
    months = [ds, *comparison_months(ds, ds_start, ds_len)]
    return scans.scan_feature_months(_snapshots(spark, tables_dir), months, source)


def scan_bin_edges(
    spark: SparkSession, tables_dir: str, ds: int = DEFAULT_DS, source_name: str = DEFAULT_SOURCE
) -> DataFrame:
    return scans.scan_bin_edges(_edge_table(spark, tables_dir), ds, source_name)


# ---------------------------------------------------------------------------------------------
# The drift report, step by step


class DriftInputs:
    """Long-form values and base-month edges of one drift report, with the width checked."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        ds: int,
        source: str,
        ds_start: int,
        ds_len: int,
    ):
        snaps = _snapshots(spark, tables_dir)
        self.ds, self.source = int(ds), source
        self.comparisons = comparison_months(ds, ds_start, ds_len)
        self.width = check_single_width(scans.scan_feature_snapshot(snaps, ds, source))
        rows = scans.scan_feature_months(snaps, [self.ds, *self.comparisons], source)
        self.long = long_features(rows, self.width)
        self.edges = scans.scan_bin_edges(_edge_table(spark, tables_dir), ds, source)

    def counts(self) -> DataFrame:
        return D.bin_counts(self.long, self.edges)

    def shares(self) -> DataFrame:
        return D.bin_shares(self.counts())

    def terms(self) -> DataFrame:
        return D.psi_terms(self.shares(), self.ds, self.comparisons)

    def psi(self) -> DataFrame:
        return D.psi_by_feature(self.terms())

    def report(self) -> DataFrame:
        return D.unpivot_psi(self.psi(), self.ds)


def _inputs(spark, tables_dir, ds, source, ds_start, ds_len) -> DriftInputs:
    return DriftInputs(spark, tables_dir, ds, source, ds_start, ds_len)


def join_bin_edges(
    spark: SparkSession, tables_dir: str, ds: int = DEFAULT_DS, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Long values of the base month with each feature's stored edges (NULL when none)."""
    snaps = _snapshots(spark, tables_dir)
    width = source_width(snaps, source)
    base = snaps.where((F.col("source") == F.lit(source)) & (F.col("ds") == F.lit(int(ds))))
    edges = scans.scan_bin_edges(_edge_table(spark, tables_dir), ds, source)
    return D.join_bin_edges(long_features(base, width), edges).select("ds", "feature", "value", "bins")


def assign_bins(
    spark: SparkSession, tables_dir: str, ds: int = DEFAULT_DS, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Each base-month value labelled with its bin against its feature's edges, or `Missing`."""
    joined = join_bin_edges(spark, tables_dir, ds, source)
    return joined.select("ds", "feature", "value", D.assign_bin(F.col("value"), F.col("bins")).alias("bin"))


def bin_counts(spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN):
    """Rows per (feature, month, bin) over the base and comparison months."""
    return _inputs(spark, tables_dir, ds, source, ds_start, ds_len).counts()


def bin_shares(spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN):
    """Bin counts with their (feature, month) totals and shares."""
    return _inputs(spark, tables_dir, ds, source, ds_start, ds_len).shares()


def pivot_bin_shares(spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN):
    """Shares of every (feature, bin) in every read month, NULL where the bin is empty (long form)."""
    inp = _inputs(spark, tables_dir, ds, source, ds_start, ds_len)
    return D.pivot_bin_shares(inp.shares(), [inp.ds, *inp.comparisons])


def psi_terms(spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN):
    """PSI term of every (feature, bin, comparison month)."""
    return _inputs(spark, tables_dir, ds, source, ds_start, ds_len).terms()


def psi_by_feature(spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN):
    """PSI of every feature against every comparison month."""
    return _inputs(spark, tables_dir, ds, source, ds_start, ds_len).psi()


def unpivot_psi(spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN):
    """PSI as rows of (feature, `psi_{base}_{month}`, score)."""
    return _inputs(spark, tables_dir, ds, source, ds_start, ds_len).report()


def psi_preview(spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN, n=50):
    """The first `n` PSI rows in feature-name order (so `num10` precedes `num2`)."""
    report = unpivot_psi(spark, tables_dir, ds, source, ds_start, ds_len)
    return report.orderBy("feature", "psi_between").limit(n)


def union_psi_batches(
    spark, tables_dir, ds=DEFAULT_DS, source=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN,
    batch: int = FEATURE_BATCH,
):
    """The PSI report assembled from feature batches of `batch` features, concatenated.

    The months are read and binned once, for all batches; the result equals the single-pass report row for row.
    """
    inp = _inputs(spark, tables_dir, ds, source, ds_start, ds_len)
    counts = checkpointed(inp.counts())
    parts = []
    for start in range(0, inp.width, batch):
        names = [f"num{i}" for i in range(start, min(start + batch, inp.width))]
        terms = D.psi_terms(D.bin_shares(counts.where(F.col("feature").isin(names))), inp.ds, inp.comparisons)
        parts.append(D.unpivot_psi(D.psi_by_feature(terms), inp.ds))
    return reduce(DataFrame.unionAll, parts)


# ---------------------------------------------------------------------------------------------
# Reports


def compute_psi(spark, tables_dir, ds=DEFAULT_DS, source_name=DEFAULT_SOURCE, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN):
    """The drift report rows of one base month and source, without writing them."""
    inp = _inputs(spark, tables_dir, ds, source_name, ds_start, ds_len)
    return inp.report().select(
        F.col("feature").alias("feature_index"),
        "psi_between",
        "psi_score",
        F.lit(inp.ds).cast("bigint").alias("ds"),
        F.lit(source_name).alias("source"),
    )


def psi_job(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source_name: str = DEFAULT_SOURCE,
    ds_start: int = DEFAULT_DS_START,
    ds_len: int = DEFAULT_DS_LEN,
    report_path: str | None = None,
) -> DataFrame:
    """Drift report of one base month and source, written as the `(ds, source)` report partition.

    The width check runs on the whole base month before anything is written; only that report
    partition is replaced. Returns the written partition read back.
    """
    path = report_path or scratch_path(spark, "psi_report")
    rows = compute_psi(spark, tables_dir, ds, source_name, ds_start, ds_len)
    sink_psi_report(rows, path)
    back = read_psi_report(spark, path)
    return back.where((F.col("ds") == F.lit(int(ds))) & (F.col("source") == F.lit(source_name)))


def packed_score_drift_job(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source_name: str = "mscore",
    ds_start: int = DEFAULT_DS_START,
    ds_len: int = DEFAULT_DS_LEN,
    edges_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Drift of packed model scores, whose fractions count: fresh deciles of month `ds`, then the PSI of each later month.

    The deciles are stored as the `(ds, source)` partition of the edge store and the rows as that of the
    report; all other partitions stay. Fails before anything is written if the base month's rows
    differ in width. The months are read once and reduced to counts per value. Returns the report partition.
    """
    comparisons = comparison_months(ds, ds_start, ds_len)
    rows = scans.scan_feature_months(_snapshots(spark, tables_dir), [ds, *comparisons], source_name)
    slots = checkpointed(slot_value_counts(rows, ["ds"], as_double=True))
    base = slots.where(F.col("ds") == int(ds))
    widths = sorted(r["w"] for r in base.where("w is not null").select("w").distinct().collect())
    if len(widths) != 1:
        raise FeatureWidthError(f"expected exactly one feature width, found {widths}")
    wanted = spark.createDataFrame([(m, widths[0]) for m in [int(ds), *comparisons]], "ds bigint, width int")
    counts = checkpointed(counts_at_width(slots, wanted, ["ds"]))
    edges = checkpointed(edges_from_value_counts(counts.where(F.col("ds") == int(ds)), ["feature"], count_col="n", store=False))
    runs = spark.createDataFrame([(int(ds), comparisons)], "base bigint, comparisons array<bigint>")
    bins = edges.select(F.lit(int(ds)).cast("bigint").alias("base"), "feature", F.col("edges").alias("bins"))
    report = checkpointed(_report_columns(D.psi_for_runs(counts, runs, bins), source_name))
    sink_bin_edges(
        edges.select(F.col("feature").alias("feature_index"), F.col("edges").alias("quantiles")),
        edges_path or scratch_path(spark, "edge_store"), ds, source_name,
    )
    path = report_path or scratch_path(spark, "psi_report")
    sink_psi_report(report, path)
    return read_psi_report(spark, path).where((F.col("ds") == int(ds)) & (F.col("source") == source_name))


def sink_psi_report_query(
    spark: SparkSession,
    tables_dir: str,
    ds: int = DEFAULT_DS,
    source_name: str = DEFAULT_SOURCE,
    ds_start: int = DEFAULT_DS_START,
    ds_len: int = DEFAULT_DS_LEN,
    report_path: str | None = None,
) -> DataFrame:
    """Write one report partition and return the whole report read back with its schema."""
    path = report_path or scratch_path(spark, "psi_report")
    sink_psi_report(compute_psi(spark, tables_dir, ds, source_name, ds_start, ds_len), path)
    return read_psi_report(spark, path)


def _base_edges(edges_table: DataFrame, keys: list[str], base_filter) -> tuple[DataFrame, set]:
    """Distinct stored edges as `keys..., base, feature, bins` for the selected partitions.

    Also returns the `(keys..., base)` partitions where one feature has two different lists;
    multi-partition jobs report and skip those partitions instead of guessing. Only the
    conflicting partition keys reach the driver.
    """
    rows = edges_table.where(base_filter).select(
        *[F.col(k) for k in keys],
        F.col("ds").alias("base"),
        F.col("feature_index").alias("feature"),
        F.col("quantiles").cast("array<double>").alias("bins"),
    ).distinct()
    clashes = (
        rows.groupBy(*keys, "base", "feature").count().where("count > 1")
        .select(*keys, "base").distinct().collect()
    )
    return rows, {tuple(r) for r in clashes}


def _report_columns(psi: DataFrame, source: str | None = None) -> DataFrame:
    src = F.col("source") if source is None else F.lit(source)
    return psi.select(
        F.col("feature").alias("feature_index"),
        D.psi_label(F.col("base"), F.col("ds")).alias("psi_between"),
        F.col("psi").alias("psi_score"),
        F.col("base").cast("bigint").alias("ds"),
        src.alias("source"),
    )


def run_psi_all_sources(
    spark, tables_dir, ds=DEFAULT_DS, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN
) -> tuple[DataFrame, dict[str, list]]:
    """Drift report of one base month for every source in one pass; returns rows and failures.

    Sources whose base month has more than one width are left out and returned as failures.
    """
    snaps = _snapshots(spark, tables_dir)
    base_rows = snaps.where(F.col("ds") == F.lit(int(ds)))
    hist = width_histogram(base_rows, ["source"]).collect()
    widths: dict[str, list] = {}
    for r in hist:
        widths.setdefault(r["source"], []).append((r["width"], r["rows"]))
    good = {s: w[0][0] for s, w in widths.items() if len(w) == 1}
    failed = {s: sorted(w) for s, w in widths.items() if len(w) != 1}
    for s, w in failed.items():
        log.warning("drift report for source %s, month %s skipped: widths %s", s, ds, w)
    comps = comparison_months(ds, ds_start, ds_len)
    edges, clashes = _base_edges(_edge_table(spark, tables_dir), ["source_name"], F.col("ds") == F.lit(int(ds)))
    for source_name, _base in clashes:
        if source_name in good:
            del good[source_name]
            failed[source_name] = "conflicting stored edges"
            log.warning("drift report for source %s, month %s skipped: conflicting stored edges", source_name, ds)
    if not good or not comps:
        return spark.createDataFrame([], _report_schema()), failed
    runs = spark.createDataFrame(
        [(s, int(ds), comps, w) for s, w in sorted(good.items())],
        "source string, base bigint, comparisons array<bigint>, width int",
    )
    months = [int(ds), *comps]
    rows = snaps.where(F.col("ds").isin(months) & F.col("source").isin(list(good)))
    rows = rows.join(F.broadcast(runs.select("source", "width")), "source")
    long = long_features(rows, "width", keep=("source", "ds"))
    counts = long.groupBy("source", "feature", "ds", "value").agg(F.count(F.lit(1)).alias("n"))
    edges = edges.withColumnRenamed("source_name", "source")
    psi = D.psi_for_runs(counts, runs.drop("width"), edges, keys=["source"])
    return _report_columns(psi), failed


def _report_schema() -> str:
    return "feature_index string, psi_between string, psi_score double, ds bigint, source string"


def psi_all_sources(
    spark, tables_dir, ds=DEFAULT_DS, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN, report_path=None
) -> DataFrame:
    """Drift report of one base month over every source, one report partition per source."""
    rows, _failed = run_psi_all_sources(spark, tables_dir, ds, ds_start, ds_len)
    path = report_path or scratch_path(spark, "psi_report")
    sink_psi_report(rows, path)
    return read_psi_report(spark, path).where(F.col("ds") == F.lit(int(ds)))


def top_drift_features(
    spark, tables_dir, ds=DEFAULT_DS, ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN, k: int = 5
) -> DataFrame:
    """The `k` features with the highest PSI per source and comparison month.

    Scores are compared at 12 decimals, so features with equal drift rank by name whatever order
    the sums were added in.
    """
    rows, _failed = run_psi_all_sources(spark, tables_dir, ds, ds_start, ds_len)
    w = Window.partitionBy("source", "psi_between").orderBy(
        F.desc(F.round("psi_score", RANK_DECIMALS)), F.asc("feature_index")
    )
    ranked = rows.where(F.col("psi_score").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "source", "psi_between", F.col("rank").cast("int"), "feature_index", "psi_score"
    )


def run_psi_backfill(
    spark, tables_dir, source_name=DEFAULT_SOURCE, first=202401, last=202412,
    ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN, skip: frozenset[int] = frozenset(),
) -> tuple[DataFrame, dict[int, object]]:
    """Drift reports for every base month in `first..last` of one source, in one pass.

    Base months in `skip` (already finished) are not recomputed. Returns the rows and a dict of
    base months that contributed nothing, with the reason.
    """

    bases, m = [], int(first)
    while m <= int(last):
        bases.append(m)
        m = add_months_to_key(m, 1)
    bases = [b for b in bases if b not in skip]
    snaps = _snapshots(spark, tables_dir).where(F.col("source") == F.lit(source_name))
    hist = width_histogram(snaps.where(F.col("ds").isin(bases)), ["ds"]).collect()
    widths: dict[int, list] = {}
    for r in hist:
        widths.setdefault(int(r["ds"]), []).append((r["width"], r["rows"]))
    report: dict[int, object] = {}
    runs = []
    edges, clashes = _base_edges(
        _edge_table(spark, tables_dir), [],
        (F.col("source_name") == F.lit(source_name)) & F.col("ds").isin(bases),
    )
    clashing = {int(b) for (b,) in clashes}
    for b in bases:
        comps = comparison_months(b, ds_start, ds_len)
        w = widths.get(b, [])
        if len(w) != 1:
            report[b] = f"width check failed: {sorted(w)}"
        elif b in clashing:
            report[b] = "conflicting stored edges"
        elif not comps:
            report[b] = "no comparison month"
        else:
            runs.append((b, comps, w[0][0]))
    if not runs:
        return spark.createDataFrame([], _report_schema()), report
    run_df = spark.createDataFrame(runs, "base bigint, comparisons array<bigint>, width int")
    months = sorted({int(b) for b, _c, _w in runs} | {c for _b, cs, _w in runs for c in cs})
    rows = snaps.where(F.col("ds").isin(months))
    counts_by_width = []
    # Values are parsed once per distinct width of the requested bases (normally one).
    for width in sorted({w for _b, _c, w in runs}):
        long = long_features(rows, width)
        counts = long.groupBy("feature", "ds", "value").agg(F.count(F.lit(1)).alias("n"))
        counts_by_width.append((width, counts))
    parts = []
    for width, counts in counts_by_width:
        sub = run_df.where(F.col("width") == width).drop("width")
        parts.append(D.psi_for_runs(counts, sub, edges))
    psi = reduce(DataFrame.unionByName, parts)
    return _report_columns(psi, source_name), report


def psi_backfill(
    spark, tables_dir, source_name=DEFAULT_SOURCE, first=202401, last=202412,
    ds_start=DEFAULT_DS_START, ds_len=DEFAULT_DS_LEN, report_path=None,
) -> DataFrame:
    """Drift report for every base month of a range, restartable.

    Base months with a report are recorded in `<report_path>/_finished`, by source and comparison
    range, and skipped on a restart. A month that failed is not, so the next run tries and reports
    it again. Each base month and source is its own report partition, so several sources can share
    a path. Returns the report rows of the range.
    """
    path = report_path or scratch_path(spark, "psi_backfill")
    done_path = f"{path}/_finished"
    run = (source_name, str(ds_start), str(ds_len))
    done = _finished_months(spark, done_path, run)
    rows, report = run_psi_backfill(
        spark, tables_dir, source_name, first, last, ds_start, ds_len, skip=frozenset(done)
    )
    for b, why in sorted(report.items()):
        log.warning("psi backfill %s %s: %s", source_name, b, why)
    sink_psi_report(rows, path)
    _record_finished(spark, done_path, run, sorted(set(_bases_in(first, last)) - set(done) - set(report)))
    return read_psi_report(spark, path).where(
        (F.col("source") == F.lit(source_name)) & F.col("ds").between(int(first), int(last))
    )


def _bases_in(first: int, last: int) -> list[int]:

    out, m = [], int(first)
    while m <= int(last):
        out.append(m)
        m = add_months_to_key(m, 1)
    return out


FINISHED = "source string, ds_start string, ds_len string, ds bigint"


def _finished_months(spark: SparkSession, path: str, run: tuple[str, str, str]) -> list[int]:
    """Months recorded as finished for a source and range in a small Parquet log (absent log: none)."""
    try:
        return [int(r["ds"]) for r in spark.read.schema(FINISHED).parquet(path).collect() if tuple(r)[:3] == run]
    except Exception as exc:  # the log does not exist before the first run
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def _record_finished(spark: SparkSession, path: str, run: tuple[str, str, str], months: list[int]) -> None:
    if months:
        spark.createDataFrame([(*run, int(m)) for m in months], FINISHED).write.mode("append").parquet(path)


# ---------------------------------------------------------------------------------------------
# Companion tables


def feature_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of NULL (Missing) values per month, source and feature, each partition at its own width.

    One scan: slots are counted at their rows' widths and stored; the modal widths and the counts
    at those widths are read off the stored table.
    """
    snaps = _snapshots(spark, tables_dir)
    slots = checkpointed(slot_value_counts(snaps))
    widths = width_table(spark, modal_widths_of(slots), ["ds", "source"], snaps.schema)
    counts = counts_at_width(slots, widths)
    return counts.groupBy("ds", "source", "feature").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("missing"),
    ).withColumn("missing_rate", F.col("missing") / F.col("rows"))


def psi_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of each month against the month before, per source and feature.

    Edges come from the earlier month's own exact deciles, at the earlier month's modal width.
    The table is scanned once: every slot is counted at its row's own width and stored, the
    per-partition width histogram (one row per month, source and width) is read off those counts
    and collected, and the counts at each pair's width are derived from the stored table.
    """
    snaps = _snapshots(spark, tables_dir)
    slots = checkpointed(slot_value_counts(snaps))
    modal = modal_widths_of(slots)
    # A month whose features are all NULL has no width, but it has rows to compare.
    present = {(r["ds"], r["source"]) for r in slots.select("ds", "source").distinct().collect()}
    pairs = []
    for (ds, source), width in sorted(modal.items()):
        nxt = add_months_to_key(ds, 1)
        if (nxt, source) in present:
            pairs.append((source, width, ds, nxt))
    if not pairs:
        return spark.createDataFrame([], "source string, feature string, ds bigint, psi_score double")
    pair_df = spark.createDataFrame(pairs, "source string, width int, base bigint, ds bigint")
    uses = pair_df.select("source", "width", F.col("base").alias("ds")).unionByName(
        pair_df.select("source", "width", "ds")
    ).distinct()
    counts = checkpointed(counts_at_width(slots, uses))
    base_counts = counts.join(
        F.broadcast(pair_df.select("source", "width", F.col("base").alias("ds")).distinct()),
        ["source", "width", "ds"],
    )
    edges = edges_from_value_counts(
        base_counts, ["source", "width", "ds", "feature"], count_col="n", store=False
    )
    runs = pair_df.groupBy("source", "width", "base").agg(F.collect_list("ds").alias("comparisons"))
    psi = D.psi_for_runs(
        counts,
        runs,
        edges.select("source", "width", F.col("ds").alias("base"), "feature", F.col("edges").alias("bins")),
        keys=["source", "width"],
    )
    return psi.select("source", "feature", "ds", F.col("psi").alias("psi_score"))
