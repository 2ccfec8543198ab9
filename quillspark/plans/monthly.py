"""The monthly production run: new decile edges and drift of the newest month, on catalog tables."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import drift as D
from quillspark.operators.features import counts_at_width, slot_value_counts
from quillspark.operators.quantiles import edges_from_value_counts
from quillspark.plans.common import log, table
from quillspark.session import checkpointed
from quillspark.sources.catalog import create_partitioned_table, replace_partitions

DEFAULT_MONTH = 202501
REPORT_COLUMNS = ("feature_index", "psi_between", "psi_score", "ds", "source")


class DriftTables(NamedTuple):
    """Catalog names of the snapshot, edge and report tables.

    Snapshots and reports are partitioned by (ds, source), edges by (ds, source_name).
    """

    snapshots: str
    edges: str
    reports: str


class MonthlyRun(NamedTuple):
    """Report rows added for the month, and what was left out: (source, month) to the reason."""

    rows: DataFrame
    failures: dict[tuple[str, int], str]


def create_drift_tables(spark: SparkSession, tables_dir: str, database: str) -> DriftTables:
    """Load the Parquet tables of a folder into partitioned catalog tables of a new database.

    Edges are widened to doubles, so that edges computed later are kept exactly.
    """
    spark.sql(f"CREATE DATABASE `{database}`")
    names = DriftTables(*[f"`{database}`.{t}" for t in ("feature_snapshots", "quantile_edges", "psi_reports")])
    edges = table(spark, tables_dir, "quantile_edges")
    create_partitioned_table(table(spark, tables_dir, "feature_snapshots"), names.snapshots, ["ds", "source"])
    create_partitioned_table(
        edges.withColumn("quantiles", F.col("quantiles").cast("array<double>")), names.edges, ["ds", "source_name"]
    )
    create_partitioned_table(table(spark, tables_dir, "psi_reports"), names.reports, ["ds", "source"])
    return names


def _stored_base_edges(edges: DataFrame, month: int) -> DataFrame:
    """Distinct edge lists of all earlier months: `source, base, feature, bins`."""
    return edges.where(F.col("ds") < F.lit(month)).select(
        F.col("source_name").alias("source"),
        F.col("ds").alias("base"),
        F.col("feature_index").alias("feature"),
        F.col("quantiles").alias("bins"),
    ).distinct()


def run_month(spark: SparkSession, tables: DriftTables, month: int) -> MonthlyRun:
    """Store the month's edges and add the month to the drift report of every earlier base month.

    Each source of the month gets its edges partition replaced. Each of its earlier months with rows
    and stored edges is a base month: rows that compare it with `month` replace those of the same
    label in its report partition, and everything else in there stays. A source whose rows differ in
    width keeps its old edges; a base month whose rows differ in width, or that stores two lists for a
    feature, adds nothing. Both are logged and returned as failures.

    Snapshots are read once, from the needed partitions only, and reduced to counts per value. A run
    that stopped half-way can be repeated: every step replaces whole partitions by the same rows.
    """
    month = int(month)
    snapshots = spark.table(tables.snapshots)
    sources = [r["source"] for r in snapshots.where(F.col("ds") == F.lit(month)).select("source").distinct().collect()]
    base_edges = checkpointed(_stored_base_edges(spark.table(tables.edges), month).where(F.col("source").isin(sources)))
    lists = base_edges.groupBy("source", "base", "feature").count().groupBy("source", "base").agg(F.max("count").alias("lists"))
    clashing = {(r["source"], r["base"]): r["lists"] > 1 for r in lists.collect()}

    bases = sorted({b for _s, b in clashing})
    slots = checkpointed(slot_value_counts(
        snapshots.where(F.col("ds").isin([*bases, month]) & F.col("source").isin(sources))
    ))
    widths: dict[tuple[str, int], list] = {}
    for r in slots.groupBy("source", "ds", "w").agg(F.count(F.lit(1))).collect():
        found = widths.setdefault((r["source"], r["ds"]), [])
        if r["w"] is not None:
            found.append(r["w"])

    failures: dict[tuple[str, int], str] = {}
    good = {}
    for part, found in widths.items():
        if part[1] != month and part not in clashing:
            continue  # rows, but no stored edges: no base month
        if len(found) != 1:
            failures[part] = f"rows have feature widths {sorted(found)}"
        elif clashing.get(part):
            failures[part] = "conflicting stored edges"
        else:
            good[part] = found[0]
    for (source, ds), why in sorted(failures.items()):
        log.warning("monthly run %s, source %s, month %s left out: %s", month, source, ds, why)

    _store_edges(slots, {s: w for (s, ds), w in good.items() if ds == month}, month, tables.edges)
    runs = [(s, w, ds, [month]) for (s, ds), w in sorted(good.items()) if ds != month]
    rows = checkpointed(_compare(slots, runs, base_edges, month))
    _add_to_reports(rows, month, tables.reports)
    return MonthlyRun(rows, failures)


def _store_edges(slots: DataFrame, widths: dict[str, int], month: int, edge_table: str) -> None:
    if not widths:
        return
    spark = slots.sparkSession
    wanted = spark.createDataFrame([(month, s, w) for s, w in widths.items()], "ds bigint, source string, width int")
    counts = counts_at_width(slots, wanted)
    edges = edges_from_value_counts(counts, ["ds", "source", "feature"], count_col="n")
    replace_partitions(
        edges.select(
            F.col("feature").alias("feature_index"), F.col("edges").alias("quantiles"), "ds", F.col("source").alias("source_name")
        ),
        edge_table,
        ["ds", "source_name"],
    )


def _compare(slots: DataFrame, runs: list[tuple], edges: DataFrame, month: int) -> DataFrame:
    """Report rows of every base month in `runs` (source, width, base, comparisons) against `month`."""
    spark = slots.sparkSession
    table_of_runs = spark.createDataFrame(runs, "source string, width int, base bigint, comparisons array<bigint>")
    # A source's rows of the new month are counted at the width of each of its base months.
    uses = [(s, w, ds) for s, w, base, _c in runs for ds in (base, month)]
    wanted = spark.createDataFrame(sorted(set(uses)), "source string, width int, ds bigint")
    counts = counts_at_width(slots, wanted)
    bins = edges.join(F.broadcast(table_of_runs.drop("comparisons")), ["source", "base"])
    psi = D.psi_for_runs(counts, table_of_runs, bins, keys=["source", "width"])
    return psi.select(
        F.col("feature").alias("feature_index"),
        D.psi_label(F.col("base"), F.col("ds")).alias("psi_between"),
        F.col("psi").alias("psi_score"),
        F.col("base").alias("ds"),
        "source",
    )


def _add_to_reports(rows: DataFrame, month: int, report_table: str) -> None:
    """Put `rows` into their report partitions in place of rows with the same label."""
    touched = F.broadcast(rows.select("ds", "source").distinct())  # one row per base month and source
    label = D.psi_label(F.col("ds"), F.lit(month))
    reports = rows.sparkSession.table(report_table).join(touched, ["ds", "source"], "left_semi")
    kept = reports.where(~F.col("psi_between").eqNullSafe(label)).select(*REPORT_COLUMNS)
    replace_partitions(checkpointed(kept.unionByName(rows)), report_table, ["ds", "source"])


def monthly_drift_run(
    spark: SparkSession, tables_dir: str, ds: int = DEFAULT_MONTH, database: str | None = None
) -> DataFrame:
    """The monthly run for `ds` on catalog tables loaded from a folder into the new database `database`.

    For tables that the catalog holds already, call `run_month`. Returns the rows added to the reports.
    """
    name = database or f"drift_{uuid.uuid4().hex[:12]}"
    return run_month(spark, create_drift_tables(spark, tables_dir, name), ds).rows
