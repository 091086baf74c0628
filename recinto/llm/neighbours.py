"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked into a graph of nearest neighbours,
and the graph is halved again and again, each time into equal parts with few
links between them. A small classifier learns which part a vector belongs to.
It files every row under its most probable part and sends every query to
several, where the rows are ranked by their exact inner products.

Rows and queries of a part are cut into blocks of bounded size, so a part that
holds a third of all vectors is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from recinto.llm.columns import read_table
from recinto.session import stage

NEIGHBOURS = 20
#: Vectors that the partitions are learned from at most; those with the smallest hashed ids are taken.
SAMPLE_ROWS = 6_000
#: Parts are halved until they would hold fewer sampled vectors than this, or ``MAX_PARTS`` is reached.
LEAST_SAMPLED = 150
MAX_PARTS = 32
#: A query visits the most probable parts until they add up to this probability.
COVERED = 0.995
GRAPH_LINKS = 10
#: Most rows and queries that one task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


def neighbour_graph(vectors: np.ndarray, links: int = GRAPH_LINKS) -> np.ndarray:
    """For each vector, the positions of those with the largest inner products, its own left out."""
    graph = np.empty((len(vectors), links), np.int64)
    for at in range(0, len(vectors), 256):  # in blocks, so that memory grows with the sample, not its square
        unlike = -(vectors[at : at + 256] @ vectors.T)
        rows = np.arange(len(unlike))
        unlike[rows, at + rows] = np.inf
        graph[at : at + 256] = np.argpartition(unlike, links, axis=1)[:, :links]
    return graph


def halve(members: np.ndarray, graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two equal halves of ``members`` with few links of ``graph`` between them.

    Averaging a value over neighbours again and again leaves the slowest
    varying pattern on the graph; its median separates the halves.
    """
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    source, target = np.repeat(np.arange(len(members)), graph.shape[1]), place[graph[members]].ravel()
    inside = target >= 0
    a, b = np.concatenate([source[inside], target[inside]]), np.concatenate([target[inside], source[inside]])
    degree = np.bincount(a, minlength=len(members)) + 1.0
    value = np.random.default_rng(7).standard_normal(len(members))
    for _ in range(200):
        value -= (value @ degree) / degree.sum()
        value = (value + np.bincount(a, value[b], len(members))) / degree
        value /= np.abs(value).max() + 1e-300
    order = np.argsort(value, kind="stable")
    return members[order[: len(order) // 2]], members[order[len(order) // 2 :]]


class Router(NamedTuple):
    """A linear classifier of vectors into parts."""

    weights: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """The probability of each part, a row for each vector."""
        scale = np.linalg.norm(vectors, axis=1, keepdims=True)
        logits = (vectors / scale) @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def learn(vectors: np.ndarray) -> Router:
    """A router for partitions of the graph of ``vectors``; a single part for few vectors."""
    parts = [np.arange(len(vectors))]
    if len(vectors) >= 2 * LEAST_SAMPLED:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        graph = neighbour_graph(unit)
        while len(parts) < MAX_PARTS and len(parts[-1]) >= 2 * LEAST_SAMPLED:
            parts = [half for part in parts for half in halve(part, graph)]
    router = Router(np.zeros((vectors.shape[1] + 1, len(parts))))
    if len(parts) == 1:
        return router
    target = np.zeros((len(vectors), len(parts)))
    for i, part in enumerate(parts):
        target[part, i] = 1
    inputs = np.column_stack([unit, np.ones(len(unit))])
    speed = np.zeros_like(router.weights)
    for _ in range(400):
        slope = inputs.T @ (target - router.probabilities(vectors)) / len(vectors)
        speed = 0.9 * speed + 2.0 * slope
        router.weights[:] += speed - 1e-5 * router.weights
    return router


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL or all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def file_vectors(vectors: DataFrame, router: Router) -> DataFrame:
    """``vectors`` with ``part``, the most probable part of each."""

    @F.pandas_udf(IntegerType())
    def part(vector: pd.Series) -> pd.Series:
        return pd.Series(router.probabilities(_matrix(vector)).argmax(axis=1))

    return vectors.withColumn("part", part("vector"))


def route_queries(queries: DataFrame, router: Router, filled: np.ndarray, k: int) -> DataFrame:
    """``queries`` with ``parts``, those to visit: enough to be probable and to hold ``k`` other rows.

    ``filled`` has the number of rows in each part.
    """

    @F.pandas_udf(ArrayType(IntegerType()))
    def parts(vector: pd.Series) -> pd.Series:
        odds = router.probabilities(_matrix(vector))
        order = np.argsort(-odds, axis=1, kind="stable")
        covered = np.cumsum(np.take_along_axis(odds, order, 1), axis=1)
        visits = 1 + np.maximum((covered < COVERED).sum(axis=1), (np.cumsum(filled[order], axis=1) <= k).sum(axis=1))
        return pd.Series([row[:n].tolist() for row, n in zip(order, visits)])

    return queries.withColumn("parts", parts("vector"))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` rows with the largest inner product for each query; of equals, those with the smaller vec_id."""
    rows = rows.drop_duplicates("vec_id").sort_values("vec_id")
    ids, columns = rows["vec_id"].to_numpy(), np.ascontiguousarray(_matrix(rows["vector"]).T)
    queries = queries.drop_duplicates("query_id")
    for query_id, vector in zip(queries["query_id"], _matrix(queries["vector"])):
        # Added up in one order for all rows, so that equal vectors get equal scores.
        scores = np.zeros(len(ids))
        for weight, column in zip(vector, columns):
            scores += weight * column
        others = ids != query_id
        scores, found = scores[others], ids[others]
        if len(found) > k:
            least = np.partition(scores, -k)[-k]
            above = np.flatnonzero(scores > least)
            best = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
            scores, found = scores[best], found[best]
        yield pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, by inner product.

    ``vectors`` and ``queries`` have the columns vec_id and vector. Ties go to
    the smaller vec_id. A query gets all other rows if they are fewer than
    ``k``, and its own vec_id never. Vectors that are NULL, all zero or hold
    NULL or non-finite components take no part, nor do rows without vec_id;
    rows that repeat a vec_id count once.
    """
    vectors, queries = (
        df.select(F.col("vec_id").cast("long"), "vector").where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        for df in (vectors, queries)
    )
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    router = learn(_matrix(sample["vector"]) if len(sample) else np.zeros((0, 1)))
    filed = stage(file_vectors(vectors, router), "neighbours-filed")
    filled = np.zeros(router.weights.shape[1], int)
    for row in filed.groupBy("part").count().collect():  # at most MAX_PARTS rows
        filled[row["part"]] = row["count"]
    routed = route_queries(queries, router, filled, k).select("vec_id", "vector", F.explode("parts").alias("part"))
    visits = stage(routed, "neighbours-visits")
    asked = {row["part"]: row["count"] for row in visits.groupBy("part").count().collect()}

    def blocks(counts: dict[int, int], size: int) -> Column:
        """How many blocks of about ``size`` the rows of a part are cut into."""
        return F.get(F.array(*[F.lit(1 + counts.get(p, 0) // size) for p in range(len(filled))]), F.col("part"))

    row_blocks, query_blocks = blocks(dict(enumerate(filled.tolist())), BLOCK_ROWS), blocks(asked, BLOCK_QUERIES)
    mine = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    cells = ["part", "row_block", "query_block"]
    rows = filed.select("vec_id", "vector", "part", mine(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    asking = visits.select(
        F.col("vec_id").alias("query_id"), "vector", "part", mine(query_blocks).alias("query_block"), every(row_blocks).alias("row_block")
    )

    def compare(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = list(_nearest(asking, rows, k)) if len(asking) and len(rows) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = asking.groupBy(*cells).cogroup(rows.groupBy(*cells)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all of them."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
