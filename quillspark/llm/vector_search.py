"""Nearest vectors by inner product, through a tree of k-means cells searched best bin first.

The tree is fitted on a bounded sample; every vector is then filed in its leaf. A query walks the
tree with a priority queue of branches, most promising first, and collects leaves until it has
as many as the calibration found necessary and these hold enough vectors for a full answer.
Leaves are scored where they lie, in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.session import checkpointed

NEAREST = 20
QUERY_EVERY = 20
# Vectors that the tree is fitted on and calibrated with, at most.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEAF_ROWS = 400
# Share of the true neighbours that the visited leaves must hold for the calibration queries.
RECALL = 0.97
# Vectors, and queries, of a leaf that are scored together.
BLOCK_ROWS = 4096


@dataclass
class KMeansTree:
    """Inner cells hold the centres of their children; leaves are numbered."""

    centres: np.ndarray | None = None
    children: list[KMeansTree] = field(default_factory=list)
    leaf: int = -1
    radius: float = 0.0


def fit_tree(vectors: np.ndarray, leaf_rows: int, rng: np.random.Generator, numbers: Iterator[int]) -> KMeansTree:
    """Splits the vectors by k-means until a cell has at most `leaf_rows` or all of them are equal."""
    if len(vectors) <= leaf_rows or not np.ptp(vectors, axis=0).any():
        return KMeansTree(leaf=next(numbers))
    centres = vectors[rng.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
    for _ in range(10):
        cell = nearest_centre(vectors, centres)
        used = np.unique(cell)
        centres = np.stack([vectors[cell == c].mean(axis=0) for c in used])
    cell = nearest_centre(vectors, centres)
    used = np.unique(cell)
    if len(used) == 1:
        return KMeansTree(leaf=next(numbers))
    return KMeansTree(centres[used], [fit_tree(vectors[cell == c], leaf_rows, rng, numbers) for c in used])


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def file_vectors(tree: KMeansTree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    if tree.centres is None:
        return np.full(len(vectors), tree.leaf)
    out = np.zeros(len(vectors), np.int64)
    cell = nearest_centre(vectors, tree.centres)
    for k, child in enumerate(tree.children):
        own = cell == k
        if own.any():
            out[own] = file_vectors(child, vectors[own])
    return out


def best_leaves(tree: KMeansTree, query: np.ndarray, visits: int, sizes: Mapping[int, int] | None = None, least: int = 0) -> list[int]:
    """The first leaves that the queue of branches, highest inner product first, yields.

    There are at least `visits` of them. With `sizes`, the vectors in each leaf, they also hold at
    least `least` vectors, if the tree has as many.
    """
    queue, leaves, order, held = [(0.0, 0, tree)], [], 1, 0
    while queue and (len(leaves) < visits or sizes is not None and held < least):
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            leaves.append(node.leaf)
            held += sizes.get(node.leaf, 0) if sizes else 0
            continue
        for score, child in zip((node.centres @ query).tolist(), node.children, strict=True):
            heapq.heappush(queue, (-score, order, child))
            order += 1
    return leaves


def calibrate(tree: KMeansTree, leaves: int, vectors: np.ndarray, recall: float) -> int:
    """Leaf visits at which the sample's own queries find `recall` of their true neighbours."""
    queries = vectors[:CALIBRATION_QUERIES]
    filed = file_vectors(tree, vectors)
    top = np.argsort(-(queries @ vectors.T), axis=1)[:, : NEAREST + 1]
    ranks = []
    for query, true in zip(queries, top, strict=True):
        place = {leaf: i for i, leaf in enumerate(best_leaves(tree, query, leaves))}
        ranks += [place[x] for x in filed[true].tolist()]
    return 1 + int(np.quantile(ranks, recall, method="higher"))


def usable_vectors(table: DataFrame) -> DataFrame:
    """Distinct vectors with the ids that share them; null, zero and non-finite ones are left out.

    Equal vectors are equally near to everything, and ties go to smaller ids. So the NEAREST + 1
    smallest ids of a vector are all that any answer can hold, while every query id is kept.
    """
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(sound & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding").distinct()
    return rows.withColumn("code", F.xxhash64("embedding"))


def nearest_vectors(table: DataFrame, query_every: int = QUERY_EVERY, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The `nearest` vectors found for each row whose vec_id is divisible by `query_every`.

    `table` has vec_id (bigint, one row each; verbatim repeats count once) and embedding (array of floats of one length).
    Nearness is the inner product in double precision, ties go to the smaller vec_id, and a query
    never finds itself. Vectors that are null, all zero, or have null or non-finite components
    take no part. The result has query_id, rank (from 1), vec_id and score.
    """
    spark = table.sparkSession
    rows = checkpointed(usable_vectors(table))
    sample = rows.groupBy("code").agg(F.first("embedding").alias("embedding")).orderBy("code").limit(SAMPLE_ROWS).collect()
    result = "query_id bigint, vec_id bigint, score double"
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = np.array([r.embedding for r in sample], np.float64)
    numbers = iter(range(len(vectors) + 1))
    tree = fit_tree(vectors, LEAF_ROWS, np.random.default_rng(3), numbers)
    leaves = next(numbers)
    shared = spark.sparkContext.broadcast((tree, calibrate(tree, leaves, vectors, recall)))

    def file_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = file_vectors(shared.value[0], matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], names=[*batch.schema.names, "leaf"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, visits = shared.value
        for batch in batches:
            # A query may find itself, hence one more than wanted.
            wanted = [best_leaves(known, q, visits, sizes, nearest + 1) for q in matrix(batch.column("embedding"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(wanted, pa.list_(pa.int32()))], names=[*batch.schema.names, "leaves"])

    def score(key: tuple[pa.Scalar, ...], queries: pa.Table, filed: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if queries.num_rows and filed.num_rows:
            ids, query_ids = filed.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
            candidates, wanted = matrix(filed.column("embedding")), matrix(queries.column("embedding"))
            for a in range(0, len(wanted), 256):
                # The sum runs over the components in their order, so equal vectors score alike everywhere.
                scores = np.einsum("qd,cd->qc", wanted[a : a + 256], candidates)
                scores[query_ids[a : a + 256, None] == ids] = -np.inf
                for query, own in zip(query_ids[a : a + 256], scores, strict=True):
                    best = np.lexsort((ids, -own))[:nearest] if len(own) <= nearest else _best(ids, own, nearest)
                    best = best[own[best] > -np.inf]
                    for column, values in zip(out, (np.full(len(best), query), ids[best], own[best]), strict=True):
                        column.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    # Of equal vectors only the smallest ids can be in an answer, one more than wanted as a query skips itself.
    rank_of_equal = F.row_number().over(Window.partitionBy("code", "embedding").orderBy("vec_id"))
    filed = rows.withColumn("twin", rank_of_equal).where(F.col("twin") <= nearest + 1).select("vec_id", "embedding")
    filed = checkpointed(filed.mapInArrow(file_all, "vec_id bigint, embedding array<float>, leaf int"))
    sizes = leaf_sizes(filed)
    queries = rows.where(F.col("vec_id") % query_every == 0).select(F.col("vec_id").alias("query_id"), "embedding")
    # Stored with a list of leaves, a query takes one row however many it visits.
    queries = checkpointed(queries.mapInArrow(route, "query_id bigint, embedding array<float>, leaves array<int>"))
    queries, filed = deal_blocks(queries.select("query_id", "embedding", F.explode("leaves").alias("leaf")), filed, sizes, leaves)
    block = ["leaf", "query_block", "block"]
    found = queries.groupBy(*block).cogroup(filed.groupBy(*block)).applyInArrow(score, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def leaf_sizes(rows: DataFrame) -> dict[int, int]:
    """Rows of each leaf. The sample bounds the number of leaves, so the driver can hold them."""
    return {r.leaf: r["count"] for r in rows.groupBy("leaf").count().collect()}


def deal_blocks(queries: DataFrame, filed: DataFrame, sizes: Mapping[int, int], leaves: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with `query_block` and `block`, so that every query of a leaf meets every vector of it once.

    A leaf with many vectors or many queries is thus scored in many groups of bounded size.
    """

    def blocks(rows: Mapping[int, int]) -> Column:
        return F.element_at(F.array(*(F.lit(-(-rows.get(i, 1) // BLOCK_ROWS)) for i in range(leaves))), F.col("leaf") + 1)

    def own(key: str, n: Column) -> Column:
        return F.pmod(F.xxhash64(key), n).cast("int")

    def each(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    of_queries, of_vectors = blocks(leaf_sizes(queries)), blocks(sizes)
    return (
        queries.withColumn("query_block", own("query_id", of_queries)).withColumn("block", each(of_vectors)),
        filed.withColumn("block", own("vec_id", of_vectors)).withColumn("query_block", each(of_queries)),
    )


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties to smaller ids, in that order."""
    least = np.partition(scores, -n)[-n]
    near = np.flatnonzero(scores >= least)
    return near[np.lexsort((ids[near], -scores[near]))[:n]]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of one length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
