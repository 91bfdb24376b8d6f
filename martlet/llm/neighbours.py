"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample is cut into balanced parts, and a small
classifier learns which part a vector belongs to.  Every row is indexed under
its most probable part; a query visits several and ranks what it finds there by
the exact measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.rows import read_table, stored

#: Vectors that the parts are learnt from, at most.
SAMPLE = 6_000
PARTS = 16
#: Share of the true neighbours that the parts a query visits shall hold.
RECALL = 0.95
GRAPH_NEIGHBOURS = 10
#: Vectors in a block, on average; a large part has several blocks of indexed
#: vectors and several of queries.
BLOCK = 20_000
#: Queries that are compared with a block at a time.
QUERIES_AT_ONCE = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The k nearest others of each unit vector, worked out in blocks."""
    k = min(k, len(vectors) - 1)
    found = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), 1000):
        near = vectors[start:start + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found[start:start + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else 0
    return found


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20,
                   slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few edges between them.

    Parts grow from halving the vectors along their main directions.  Then, in
    each round, vectors move to the part that holds most of their neighbours,
    largest gain first, while that part has room.
    """
    part = np.zeros(len(vectors), np.int64)
    made = 1
    while made < parts:
        for old in range(min(made, parts - made)):
            rows = np.flatnonzero(part == old)
            if len(rows) > 1:
                centred = vectors[rows] - vectors[rows].mean(axis=0)
                main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
                part[rows[np.argsort(centred @ main, kind="stable")[len(rows) // 2:]]] = made + old
        made += min(made, parts - made)
    room = int(np.ceil(slack * len(vectors) / parts))
    sizes = np.bincount(part, minlength=parts)
    every = np.arange(len(vectors))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (np.repeat(every, graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wanted = votes.argmax(axis=1)
        gain = votes[every, wanted] - votes[every, part]
        moved = 0
        for at in np.argsort(-gain, kind="stable"):
            if gain[at] <= 0:
                break
            if sizes[wanted[at]] < room:
                sizes[part[at]] -= 1
                sizes[wanted[at]] += 1
                part[at] = wanted[at]
                moved += 1
        if moved == 0:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier from unit vectors to parts."""

    weights: np.ndarray
    bias: np.ndarray

    def ranked(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        return np.argsort(-(unit(vectors) @ self.weights + self.bias), axis=1,
                          kind="stable")[:, :probes]


def fit_router(vectors: np.ndarray, parts: int = PARTS, steps: int = 300) -> Router:
    """Learn to tell the parts of the vectors' neighbour graph apart."""
    width = vectors.shape[1] if vectors.ndim == 2 else 0
    parts = max(1, min(parts, len(vectors) // 20))
    weights, bias = np.zeros((width, parts)), np.zeros(parts)
    if parts == 1:
        return Router(weights, bias)
    vectors = unit(vectors)
    wanted = np.eye(parts)[balanced_parts(vectors, neighbour_graph(vectors), parts)]
    speed = [np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(steps):
        scores = vectors @ weights + bias
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        off = chance / chance.sum(axis=1, keepdims=True) - wanted
        speed[0] = 0.9 * speed[0] - 5 * vectors.T @ off / len(vectors)
        speed[1] = 0.9 * speed[1] - 5 * off.mean(axis=0)
        weights, bias = weights + speed[0], bias + speed[1]
    return Router(weights, bias)


def probes_needed(router: Router, known: np.ndarray, held_out: np.ndarray, k: int,
                  recall: float) -> int:
    """How many parts to visit so as to find ``recall`` of the k nearest.

    Measured with vectors that the router was not fitted on.  Clustered vectors
    need few parts; vectors without any structure need most of them.
    """
    parts = len(router.bias)
    if parts == 1 or not len(held_out):
        return parts
    near = np.argsort(-(unit(held_out) @ unit(known).T), axis=1)[:, :k]
    home = router.ranked(known, 1)[:, 0][near]
    place = (router.ranked(held_out, parts)[:, None, :] == home[:, :, None]).argmax(axis=2)
    found = np.cumsum(np.bincount(place.ravel(), minlength=parts)) / place.size
    return int(np.argmax(found >= recall)) + 1


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) and length of the rows that can be compared."""
    as_double = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return as_double.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
                           & (square > 0))


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Equal vectors as one row with their smallest ids, ``copies`` at most.

    More ids than a query returns are never needed: ties go to smaller ids.
    """
    same = Window.partitionBy("vector_id").orderBy("vec_id")
    few = (vectors.withColumn("vector_id", F.xxhash64("embedding"))
           .dropDuplicates(["vector_id", "vec_id"])
           .withColumn("place", F.row_number().over(same)).where(F.col("place") <= copies))
    return few.groupBy("vector_id").agg(F.first("embedding").alias("embedding"),
                                        F.sort_array(F.collect_list("vec_id")).alias("ids"))


def routed(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """Each vector once for each of its ``probes`` most probable parts."""
    names = vectors.columns
    at = names.index("embedding")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.ranked(np.array(batch.column(at).to_pylist()), probes)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(parts.tolist(), pa.list_(pa.int32()))],
                    [*names, "parts"])

    types = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return (vectors.mapInArrow(route, f"{types}, parts array<int>")
            .withColumn("part", F.explode("parts")).drop("parts"))


def best_in_block(queries: np.ndarray, vectors: np.ndarray, ids: list[list[int]],
                  k: int) -> Iterator[tuple[int, int, float]]:
    """(query row, vec_id, cosine) of the k nearest, ties to smaller ids.

    A matrix product finds who comes near; cosines are then summed one pair at
    a time in one order, so equal vectors get equal cosines wherever they lie.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    units = (vectors / lengths[:, None]).T
    top = min(k, len(vectors))
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[first:first + QUERIES_AT_ONCE]
        rough = unit(some) @ units
        least = np.partition(rough, len(vectors) - top, axis=1)[:, len(vectors) - top] - 1e-9
        for row, query in enumerate(some):
            near = np.flatnonzero(rough[row] >= least[row])
            exact = (vectors[near] * query).sum(axis=1) \
                / (lengths[near] * np.sqrt((query * query).sum()))
            found = sorted((-score, vec_id) for score, at in zip(exact.tolist(), near, strict=True)
                           for vec_id in ids[at])
            yield from ((first + row, vec_id, -score) for score, vec_id in found[:k])


def in_blocks(visits: DataFrame, index: DataFrame,
              size: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``block`` and ``query_block`` beside their ``part``.

    Each query of a part meets each indexed vector of it in one pair of blocks,
    and a pair holds about ``size`` rows of either table at most.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count("*") / size).alias(name))

    # One row per part.
    counts = F.broadcast(blocks(index, "blocks").join(blocks(visits, "query_blocks"), "part"))

    def placed(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)
        return (rows.join(counts, "part").withColumn(own, F.pmod("vector_id", own_count))
                .withColumn(other, F.explode(every)).drop("blocks", "query_blocks"))

    return (placed(visits, "query_block", "query_blocks", "block", "blocks"),
            placed(index, "block", "blocks", "query_block", "query_blocks"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5,
            recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest of each query.

    ``vectors`` has vec_id and embedding; queries are the rows where
    ``is_query`` holds, candidates all rows but the query's own.  The score is
    the cosine in double precision; ties go to the smaller vec_id.  Vectors
    that are null, zero or hold a null or non-finite component take no part.
    Repeated ids with one vector count once.
    """
    rows = usable(vectors)
    sample = np.array([row[0] for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id")
                       .limit(SAMPLE).select("embedding").collect()])
    held_out, known = np.split(sample, [len(sample) // 6])
    router = fit_router(known)
    probes = probes_needed(router, known, held_out, k, recall)
    # One more than k, as a query may find itself.
    index = stored(routed(distinct_vectors(rows, k + 1), router, 1), "index")
    asked = rows.where(is_query).withColumn("vector_id", F.xxhash64("embedding"))
    visits = stored(routed(asked.groupBy("vector_id").agg(F.first("embedding").alias("embedding")),
                           router, probes), "visits")
    visits, index = in_blocks(visits, index)

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [] if queries.empty or block.empty else list(best_in_block(
            np.stack(queries["embedding"]), np.stack(block["embedding"]), list(block["ids"]), k + 1))
        names = queries["vector_id"].to_numpy()
        return pd.DataFrame({"vector_id": names[[row for row, _, _ in found]] if found else [],
                             "vec_id": [vec_id for _, vec_id, _ in found],
                             "score": [score for _, _, score in found]})

    pair = ["part", "block", "query_block"]
    found = (visits.select(*pair, "vector_id", "embedding").groupBy(*pair)
             .cogroup(index.select(*pair, "embedding", "ids").groupBy(*pair))
             .applyInPandas(search, "vector_id long, vec_id long, score double"))
    by_vector = Window.partitionBy("vector_id").orderBy(F.desc("score"), "vec_id")
    found = (found.withColumn("place", F.row_number().over(by_vector))
             .where(F.col("place") <= k + 1).drop("place"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "vector_id").distinct()
            .join(found, "vector_id").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_from(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of every fiftieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
