"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors of unit length are cut in two halves, and each half is assigned to the
nearest of a few centroids; a pair of centroids is a cell.  A query visits cells
in the order of summed distance, taken from a heap, until they hold a given share of
all vectors, and the vectors in those cells are compared exactly.

Centroids are fitted on at most ``SAMPLE`` vectors; all vectors are indexed.  Cells
are worked on one by one, large ones in parts and the queries in blocks, so no task
holds many more than ``PART`` vectors of the index and as many queries at once.  Of
identical vectors only the ``k + 1`` with the smallest ids can be among the ``k``
nearest of any query, and only they are indexed.

``share`` trades work for recall.  Data without clusters need a high one: for 64
independent dimensions 0.65 finds more than nine in ten of the true neighbours, and
0.95 all but a few in a thousand.  The share is the same for tables of every size.

Defined cases: vectors that are NULL or zero, hold NULL or non-finite values, or
have another length than most take no part, nor do NULL ids; repeated rows count
once; ties go to the smaller id; with fewer than ``k`` other vectors all are
returned; extra columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.session import pin
from yardline.sources.tables import read_table

SAMPLE = 20_000
CENTROIDS = 16  # of each half
SHARE = 0.95  # visited share of all vectors
PART = 20_000
QUERY_EVERY = 50


def usable_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id, vector`` of the rows that take part, each once."""
    values = table.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = values.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    length = values.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return values.where(F.size("vector") == (length["n"] if length else 0))


def centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from ``count`` points of the sample."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(1)
        centres = np.array([points[nearest == k].mean(0) if (nearest == k).any() else c
                            for k, c in enumerate(centres)])
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre, less the point's own square."""
    return (centres ** 2).sum(1) - 2 * points @ centres.T


class MultiIndex:
    """The centroids of both halves, and once the cells are counted their sizes."""

    def __init__(self, sample: np.ndarray, count: int) -> None:
        self.half, self.count = sample.shape[1] // 2, min(count, len(sample))
        self.centres = [centroids(h, self.count) for h in self._halves(sample)]
        self.sizes: dict[int, int] = {}

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return unit[:, :self.half], unit[:, self.half:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (distances(h, c).argmin(1) for h, c in zip(self._halves(vectors), self.centres))
        return first * self.count + second

    def visit(self, vector: np.ndarray, enough: float) -> list[int]:
        """Cells in the order of summed distance, until they hold ``enough`` vectors."""
        near = [distances(h, c)[0] for h, c in zip(self._halves(vector[None]), self.centres)]
        order = [n.argsort(kind="stable") for n in near]
        heap, met, visited, held = [(0.0, 0, 0)], {(0, 0)}, [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(order[0][i] * self.count + order[1][j])
            if self.sizes.get(cell):
                visited.append(cell)
                held += self.sizes[cell]
            for a, b in ((i + 1, j), (i, j + 1)):
                if max(a, b) < self.count and (a, b) not in met:
                    met.add((a, b))
                    heapq.heappush(heap, (float(near[0][order[0][a]] + near[1][order[1][b]]), a, b))
        return visited


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_list(table: DataFrame, name: str, kind: str, function: Callable) -> DataFrame:
    """``table`` (id, vector) with a column computed from the matrix of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([*batch.columns, pa.array(function(_matrix(batch.column(1))))],
                                      names=["id", "vector", name])
    return table.mapInArrow(add, f"id long, vector array<double>, {name} {kind}")


def deal(indexed: DataFrame, routed: DataFrame, sizes: dict[int, int], queries: int,
         most: int = PART) -> tuple[DataFrame, DataFrame]:
    """``indexed`` (id, vector, cell) and ``routed`` queries (id, vector, cells) with the keys
    ``cell, part, block``: every part of a cell, of about ``most`` vectors, meets every block of
    about as many queries once."""
    blocks = max(-(-queries // most), 1)
    split = F.create_map(*[F.lit(x).cast("long") for cell, size in sizes.items() for x in (cell, -(-size // most))])
    parts = F.element_at(split, F.col("cell"))
    held = indexed.withColumn("part", F.pmod(F.xxhash64("id"), parts)) \
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = routed.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                          F.explode("cells").alias("cell")) \
                  .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return held, asked


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, count: int = CENTROIDS,
            share: float = SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest ``vectors`` found for each of
    ``queries`` (both id, vector), the query's own id left out."""
    result = "query_id long, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"]
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex(np.array(sample.tolist()), count)

    copies = Window.partitionBy("vector").orderBy("id")
    indexed = pin(_add_list(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                            .select("id", "vector"), "cell", "long", index.cells))
    index.sizes = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()}  # count ** 2 rows at most
    enough = max(share * sum(index.sizes.values()), k + 1)

    routed = _add_list(queries, "cells", "array<long>", lambda m: [index.visit(v, enough) for v in m])
    held, asked = deal(indexed, routed, index.sizes, queries.count())

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if ours.num_rows and theirs.num_rows:
            ids, rows, asking = ours["id"].to_numpy(), _matrix(ours["vector"]), _matrix(theirs["vector"])
            sizes = np.sqrt(np.einsum("vd,vd->v", rows, rows))
            for query, vector in zip(theirs["id"].to_pylist(), asking):
                score = np.einsum("vd,d->v", rows, vector) / (sizes * np.sqrt(np.einsum("d,d->", vector, vector)))
                best = np.lexsort((ids, -score))[:k + 1]
                found += [(query, int(ids[i]), float(score[i])) for i in best if ids[i] != query][:k]
        return pa.table({name: pa.array([f[n] for f in found], kind) for n, (name, kind) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    keys = ["cell", "part", "block"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
                .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` of every one whose id is divisible by fifty."""
    vectors = pin(usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"))
    return nearest(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
