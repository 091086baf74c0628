"""Quality classifier: a generalised additive model over text measures.

The score of a text is a sum of table look-ups: one table per measure and one
per chosen pair of measures, passed through a logistic curve. The tables are
learned by cyclic boosting. Each round visits every measure in turn and adds a
small step of a shallow tree, fitted on that measure's bins alone, so each
table shows what its measure contributes. Pairs are fitted afterwards on what
is left over.

Training uses a bounded sample of labelled documents on the Spark driver; the
measures and the scores cover every document on the executors.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.llm.columns import read_table
from recinto.llm.quality_rules import with_measures

#: What the model looks at; nothing but the text enters a measure.
MEASURES = (
    "n_words",
    "mean_word_chars",
    "symbols_per_word",
    "capitals_ratio",
    "stop_word_ratio",
    "dup_line_ratio",
    "repeat_ratio",
)
#: Labelled documents that a model is fitted on at most; those with the smallest hashed ids are taken.
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, STEP, DEPTH, PAIRS = 150, 40, 0.1, 2, 3
#: Added to the curvature of a leaf, so that small leaves stay close to 0.
DAMPING = 5.0


class Model(NamedTuple):
    """Look-up tables: ``tables[i]`` for measure i over ``edges[i]``, ``pair_tables`` for pairs of measures."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], x[:, i], "right")]
        coarse = {i: np.searchsorted(self.pair_edges[i], x[:, i], "right") for pair in self.pair_tables for i in pair}
        for (i, j), table in self.pair_tables.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """The step for each bin from a tree of ``depth`` over ordered bins."""
    leaf = np.full(len(slope), slope.sum() / (curve.sum() + DAMPING))
    if depth == 0 or len(slope) == 1:
        return leaf
    left, weight = slope.cumsum()[:-1], curve.cumsum()[:-1]
    gain = left**2 / (weight + DAMPING) + (slope.sum() - left) ** 2 / (curve.sum() - weight + DAMPING)
    cut = int(gain.argmax()) + 1
    return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)])


def _quadrants(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cross-shaped cut of a grid: its gain, and the step for each cell."""

    def corners(grid: np.ndarray) -> list[np.ndarray]:
        sums = grid.cumsum(0).cumsum(1)
        a, rows, columns = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
        return [a, rows - a, columns - a, sums[-1, -1] - rows - columns + a]

    parts = list(zip(corners(slope), corners(curve)))
    gain = sum(g**2 / (h + DAMPING) for g, h in parts)
    r, c = np.unravel_index(gain.argmax(), gain.shape)
    steps = [g[r, c] / (h[r, c] + DAMPING) for g, h in parts]
    out = np.empty_like(slope)
    out[: r + 1, : c + 1], out[: r + 1, c + 1 :], out[r + 1 :, : c + 1], out[r + 1 :, c + 1 :] = steps
    return float(gain[r, c]), out


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Where bins meet: halfway between quantiles, so that values which lie far apart are kept apart."""
    levels = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)))
    return (levels[1:] + levels[:-1]) / 2


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """The model for measures ``x`` (a row per text) and labels ``y`` (0 or 1).

    Without rows, or with one label only, every text gets nearly the same score.
    """
    n, width = x.shape
    chance = (y.sum() + 1) / (n + 2)
    base = float(np.log(chance / (1 - chance)))
    edges = [_edges(x[:, i], BINS) if n else np.zeros(0) for i in range(width)]
    coarse_edges = [_edges(x[:, i], PAIR_BINS) if n else np.zeros(0) for i in range(width)]
    bins = [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(n, base)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS if n else 0):
        for i, table in enumerate(tables):
            step = STEP * _tree(*sums(bins[i], len(table)), DEPTH)
            table += step
            total += step[bins[i]]

    coarse = [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(coarse_edges)]
    grids = {
        (i, j): (coarse[i] * (len(coarse_edges[j]) + 1) + coarse[j], (len(coarse_edges[i]) + 1, len(coarse_edges[j]) + 1))
        for i, j in combinations(range(width), 2)
        if len(coarse_edges[i]) and len(coarse_edges[j])
    }

    def best_step(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        cells, shape = grids[pair]
        slope, curve = sums(cells, shape[0] * shape[1])
        return _quadrants(slope.reshape(shape), curve.reshape(shape))

    chosen = sorted(grids, key=lambda pair: -best_step(pair)[0])[:PAIRS]
    pair_tables = {pair: np.zeros(grids[pair][1]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in pair_tables.items():
            step = STEP * best_step(pair)[1]
            table += step
            total += step.ravel()[grids[pair][0]]
    return Model(base, edges, tables, coarse_edges, pair_tables)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the model's measures of every whole text."""
    repeat = F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))
    return with_measures(docs, *keep).withColumn("repeat_ratio", repeat).select(*keep, *[F.col(m).cast("double") for m in MEASURES])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """A model of ``labels.quality``, from at most ``max_rows`` labelled documents that are not held out."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    # Both sides are bounded by max_rows: ids on one, measures on the other.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = measured(chosen, "doc_id", "quality").orderBy("doc_id").drop("doc_id").toPandas()
    return fit(rows[list(MEASURES)].to_numpy(float), rows["quality"].to_numpy(float))


def with_scores(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1 for every row; NULL and empty texts get one too."""

    @F.pandas_udf("double")
    def score(*measures: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack([m.to_numpy(float) for m in measures])))

    # Marked as not deterministic, the call stays where it stands and runs once for a row.
    return measured(docs, *keep).select(*keep, score.asNondeterministic()(*MEASURES).alias("score"))


def drop_low_quality(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with their columns as they are."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return with_scores(rows, model, "row").where(F.col("score") >= threshold).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return with_scores(docs, model, "doc_id").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
