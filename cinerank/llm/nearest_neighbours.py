"""Approximate nearest neighbours by inner product over balanced posting lists.

A sample of the vectors is halved again and again into lists of equal size,
whose means are the centroids.  Every vector joins the lists of all centroids
about as near as its nearest one, so vectors at a border stand in several
lists.  A query walks a graph of the centroids held in memory and searches the
lists whose centroids are, again by ratio, not much farther than the nearest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.session import materialize

SAMPLE_VECTORS = 16_384
VECTORS_PER_LIST = 64  # of the sample
LINKS = 24
BEAM = 96
COPY_RATIO, MOST_COPIES = 1.08, 4
SEARCH_RATIO = 1.35
TILE_VECTORS, TILE_QUERIES = 16_384, 4_096


def balanced_lists(vectors: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Centroids of lists of about ``size`` vectors, made by halving along the line between two means."""
    rng = np.random.default_rng(seed)
    done, waiting = [], [vectors]
    while waiting:
        own = waiting.pop()
        if len(own) < 2 * size:
            done.append(own.mean(0))
            continue
        means = own[rng.choice(len(own), 2, replace=False)]
        for _ in range(6):
            side = own @ (means[0] - means[1])
            order = np.argpartition(side, len(own) // 2)
            means = np.stack([own[order[len(own) // 2 :]].mean(0), own[order[: len(own) // 2]].mean(0)])
        waiting += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    return np.stack(done)


@dataclass
class CentroidGraph:
    """Centroids, each linked with its nearest others, after vectors were lifted to one common length."""

    centroids: np.ndarray
    longest: float
    links: np.ndarray | None = None

    def __post_init__(self):
        if self.links is None:
            self.links = np.argsort(self._distances(self.centroids), axis=1)[:, : LINKS + 1]

    def _distances(self, points: np.ndarray) -> np.ndarray:
        return np.maximum((points**2).sum(1)[:, None] - 2 * points @ self.centroids.T + (self.centroids**2).sum(1), 0)

    @staticmethod
    def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
        """One more coordinate makes all vectors equally long, so the largest inner product is the smallest distance."""
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def nearest(self, points: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(row of the point, list) for all lists found within ``ratio`` of the distance to the nearest centroid.

        A best-first walk over the graph: each round visits the neighbours of
        the best centroid not yet visited, and ends when the beam has none.
        """
        n, rows, beam = len(points), np.arange(len(points)), min(BEAM, len(self.centroids))
        far = np.full((n, len(self.centroids)), np.inf)
        visited = np.zeros_like(far, bool)
        norms = (self.centroids**2).sum(1)

        def look(which: np.ndarray, lists: np.ndarray) -> None:
            gap = (points[which] ** 2).sum(1)[:, None] - 2 * np.einsum("nd,nkd->nk", points[which], self.centroids[lists]) + norms[lists]
            far[which[:, None], lists] = np.maximum(gap, 0)

        starts = np.linspace(0, len(self.centroids) - 1, min(16, len(self.centroids))).astype(int)
        look(rows, np.tile(starts, (n, 1)))
        while len(rows):
            limit = np.partition(far[rows], beam - 1, axis=1)[:, beam - 1]
            open_far = np.where(visited[rows], np.inf, far[rows])
            best = open_far.argmin(1)
            value = open_far[np.arange(len(rows)), best]
            going = np.isfinite(value) & (value <= limit)
            rows, best = rows[going], best[going]
            if len(rows):
                visited[rows, best] = True
                look(rows, self.links[best])
        chosen = np.sqrt(far) <= ratio * np.sqrt(far.min(1, keepdims=True)) + 1e-9
        if most < far.shape[1]:
            chosen &= far <= np.partition(far, most - 1, axis=1)[:, most - 1 : most]
        return np.nonzero(chosen)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) without vectors that are null, zero, of another length than most, or hold null or non-finite numbers."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual.n if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", ratio: float = SEARCH_RATIO) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors of largest inner product found for each query.

    ``is_query`` is a condition on ``id``; a query is no neighbour of itself.
    Scores are inner products in double precision; ties go to the smaller id.
    Vectors that are null, zero, or hold null or non-finite numbers take no
    part.  The lists are fitted on at most SAMPLE_VECTORS vectors; all vectors
    are indexed.  Ids should be unique.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col)
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    longest = float(np.sqrt(rows.agg(F.max(length)).first()[0] or 0.0))
    sample = [r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("v").collect()]
    schema = "query_id bigint, id bigint, score double"
    if not sample:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    graph = CentroidGraph(balanced_lists(CentroidGraph.lift(np.array(sample), longest), VECTORS_PER_LIST), longest)
    shared = spark.sparkContext.broadcast(graph)  # at most SAMPLE_VECTORS / VECTORS_PER_LIST centroids, twice

    def posted(as_queries: bool):
        def run(batches):
            graph = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, 2048):
                    part = batch.slice(at, 2048)
                    points = _matrix(part["v"])
                    if as_queries:  # only a query's direction matters
                        lengths = np.sqrt((points**2).sum(1, keepdims=True))
                        lifted = np.column_stack([points / lengths * graph.longest, np.zeros(len(points))])
                        row, where = graph.nearest(lifted, ratio, len(graph.centroids))
                    else:
                        row, where = graph.nearest(graph.lift(points, graph.longest), COPY_RATIO, MOST_COPIES)
                    yield pa.RecordBatch.from_arrays([pa.array(where.astype(np.int32)), part["id"].take(pa.array(row)), part["v"].take(pa.array(row))], ["list", "id", "v"])

        return run

    lists = "list int, id bigint, v array<double>"
    data = materialize(rows.mapInArrow(posted(False), lists))
    queries = materialize(rows.where(is_query(F.col("id"))).mapInArrow(posted(True), lists))

    # Long lists and lists with many queries are cut into tiles; each side meets all parts of the other.
    sizes = data.groupBy("list").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("parts"))
    asked = queries.groupBy("list").agg(F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("query_parts"))
    tiles = F.broadcast(sizes.join(asked, "list"))  # one row per centroid
    hashed = F.xxhash64("id")
    here = data.join(tiles, "list").select("list", F.pmod(hashed, "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"), F.lit(False).alias("query"), "id", "v")
    ask = queries.join(tiles, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(hashed, "query_parts").cast("int").alias("query_part"), F.lit(True).alias("query"), "id", "v")

    def search(table: pa.Table) -> pa.Table:
        asks = table["query"].to_numpy()
        ids, points = table["id"].to_numpy(), _matrix(table["v"].combine_chunks())
        order = np.argsort(ids[~asks], kind="stable")
        own, own_points = ids[~asks][order], points[~asks][order]
        found = []
        for query, point in zip(ids[asks], points[asks], strict=True):
            score = np.einsum("nd,d->n", own_points, point)
            score[own == query] = -np.inf
            limit = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            best = np.flatnonzero((score >= limit) & (own != query))
            best = best[np.argsort(-score[best], kind="stable")[:k]]
            found.append((np.full(len(best), query), own[best], score[best]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)) if found else {"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    hits = here.unionByName(ask).groupBy("list", "part", "query_part").applyInArrow(search, schema).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), lambda i: i % 20 == 0)
