"""Embedding whitening: vectors turned and scaled so that their strongest directions vary equally and independently.

The covariance of the vectors is never formed, as that would square its rounding
errors. Instead:

1. Tasks reduce their centred rows to small triangular factors by *QR*, block by
   block; the factors of all tasks are reduced again to a single one, R.
2. Householder reflections turn R into a *bidiagonal* matrix.
3. The *dqds* transform finds the singular values of that matrix, small ones as
   accurately as large ones. Their squares are the variances.
4. For each variance a *twisted factorisation* gives the direction that belongs
   to it; the reflections of step 2 carry it back to the vectors' own axes.

Points have whole-number coordinates, so their sums are exact and the centre does
not depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.llm.columns import read_table
from recinto.session import stage

COMPONENTS = 16
#: Grid steps for each unit of an embedding, and the grid position of 0.
STEPS, ORIGIN = 64, 1_000_000
#: Components of this size or more have no place on the grid; their vectors take no part.
LARGEST = float(1 << 30)
#: Tasks that reduce the triangular factors of all others.
REDUCERS = 16
#: Directions with less than this part of the largest spread (standard deviation) count as constant.
LEAST_SPREAD = 1e-10
#: Squared off-diagonal entries below this part of a squared singular value change none of its digits.
NEGLIGIBLE = (16 * np.finfo(float).eps) ** 2
#: Variances that differ by less than this part share their directions' plane.
ALIKE = 1e-10


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, entries above it, turn): ``r`` is some rotation times that bidiagonal matrix times ``turn`` transposed."""
    a, turn = r.copy(), np.eye(r.shape[1])

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """The unit vector whose reflection moves all of ``x`` into its first entry."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else None

    for k in range(len(a)):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < len(a) and (v := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def _transform(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One quotient-difference step: the same squared singular values less ``shift``, and the step's differences."""
    new_q, new_e, differences = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for i, (below, off) in enumerate(zip(q[1:], e)):
        differences[i] = d
        new_q[i] = d + off
        ratio = below / new_q[i]
        new_e[i] = off * ratio
        d = d * ratio - shift
    differences[-1] = new_q[-1] = d
    return new_q, new_e, differences


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix without zeros on its diagonal, largest first."""
    found, blocks = [], [(diagonal**2, above**2, 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        if q[0] < q[-1]:  # the smallest values are found fastest at the end
            q, e = q[::-1], e[::-1]
        while len(q) > 1:
            cuts = np.flatnonzero(e <= NEGLIGIBLE * (total + np.minimum(q[:-1], q[1:])))
            if len(cuts):
                at = cuts[-1] + 1
                blocks.append((q[:at], e[: at - 1], total))
                q, e = q[at:], e[at:]
                continue
            q, e, d = _transform(q, e, 0.0)
            # The differences are the inverse matrix's diagonal, inverted: all values are at least this large.
            shift = 0.0 if (d <= 0).any() else 1 / np.sum(1 / d)
            shifted = _transform(q, e, shift)
            if (shifted[2] > 0).all():
                q, e, total = shifted[0], shifted[1], total + shift
        found.append(total + q[0])
    return np.sort(found)[::-1]


def _directions(diagonal: np.ndarray, above: np.ndarray, value: float, count: int) -> list[np.ndarray]:
    """``count`` unit vectors that a bidiagonal matrix stretches by the root of ``value``.

    The matrix's square less ``value`` is factorised from the top down and from
    the bottom up. Where the two meet (the twist), the smallest remainder shows
    the entry in which the direction is largest; the factors give the others.
    """
    n, tiny = len(diagonal), np.finfo(float).tiny
    q, e, links, lower = diagonal**2, above**2, diagonal[:-1] * above, above / diagonal[:-1]
    down, up, s, p = np.zeros(n), np.zeros(n), np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        down[i] = links[i] / (q[i] + s[i] or tiny)
        s[i + 1] = down[i] * lower[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = q[i] / (e[i] + p[i + 1] or tiny)
        up[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    share = 1 / np.maximum(np.abs(s + p + value), tiny)
    share /= share.max()
    share *= count / share.sum()
    found: list[np.ndarray] = []
    for _ in range(count):
        twist = int(np.argmax(share - sum(f**2 for f in found)))
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        for other in found * 2:
            z -= (z @ other) * other
        found.append(z / np.linalg.norm(z))
    return found


class Whitening(NamedTuple):
    """A fitted whitening: the number of points and their sums, and for each component its direction and figures."""

    n: int
    sums: np.ndarray
    #: A column for each component, already divided by its spread.
    directions: np.ndarray
    #: Each component's part of the total variance.
    explained: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """``n`` times the points' distances from the centre, exactly."""
        return self.n * points - self.sums

    def apply(self, points: np.ndarray) -> np.ndarray:
        """The whitened points, a column for each component."""
        return (self.centred(points) / self.n) @ self.directions


def solve(r: np.ndarray, n: int, sums: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """The whitening of ``n`` points whose centred rows have the triangular factor ``r``."""
    full = np.zeros((r.shape[1], r.shape[1]))
    full[: len(r)] = r
    largest = np.abs(full).max(initial=0.0)
    if not largest:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0))
    diagonal, above, turn = bidiagonal(full / largest)
    diagonal[np.abs(diagonal) < 1e-30] = 1e-30
    values = squared_singular_values(diagonal, above)
    total, values = values.sum(), values[values > values[0] * LEAST_SPREAD**2]
    directions: list[np.ndarray] = []
    while len(directions) < min(components, len(values)):
        value = values[len(directions)]
        alike = int(np.sum(np.abs(values - value) <= ALIKE * value))
        # Between values that agree in all digits, a factorisation just beside them finds their whole plane.
        directions += _directions(diagonal, above, value * (1 + 1e-13) if alike > 1 else value, alike)
    kept = min(components, len(values))
    spread = np.sqrt(values[:kept] / n) * largest
    return Whitening(n, sums, turn @ np.column_stack(directions[:kept]) / spread, values[:kept] / total)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _rows(matrix: np.ndarray, name: str) -> pa.RecordBatch:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, matrix.ravel())], [name])


def _sums(points: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """How many points there are, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(_matrix(batch.column("point"), width).sum(axis=0), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(sums)], ["axis", "total"])

    totals = points.select("point").mapInArrow(add, "axis long, total long").groupBy("axis").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    by_axis = {row["axis"]: int(row["total"]) for row in totals.collect()}  # a row for each axis
    return by_axis[width], np.array([by_axis[i] for i in range(width)], np.int64)


def _triangular(rows: DataFrame, width: int, centre: Whitening | None = None) -> DataFrame:
    """The triangular factor of each task's rows, which are centred first if ``centre`` is given."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            block = _matrix(batch.column(0), width)
            factor = np.linalg.qr(np.vstack([factor, block if centre is None else centre.centred(block) / centre.n]), mode="r")
        if len(factor):
            yield _rows(factor, "row")

    return rows.mapInArrow(reduce, "row array<double>")


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors in the column ``point`` (whole numbers, equally many); None without any.

    Axes along which the points don't vary give no component.
    """
    first = points.select(F.size("point")).first()
    if first is None:
        return None
    width = first[0]
    n, sums = _sums(points, width)
    centre = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0))
    factors = _triangular(points.select("point"), width, centre)
    last = _triangular(factors.repartition(REDUCERS), width).collect()  # at most ``width`` rows from each reducer
    return solve(np.linalg.qr(np.array([row["row"] for row in last]), mode="r"), n, sums, components)


def identity_error(points: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened points' covariance less the identity, measured on all ``points``."""
    width, kept = len(model.sums), model.directions.shape[1]
    if not kept:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = np.column_stack([model.apply(_matrix(batch.column("point"), width)), np.ones(batch.num_rows)])
            entries = (white.T @ white).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(entries))), pa.array(entries)], ["entry", "total"])

    found = points.select("point").mapInArrow(products, "entry long, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    total = np.zeros((kept + 1) ** 2)
    for row in found.collect():  # a row for each pair of components
        total[row["entry"]] = row["total"]
    total = total.reshape(kept + 1, kept + 1) / model.n
    return float(np.abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(kept)).max())


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """(key, component, deviation, whitened): a row for each component of every row's ``point``.

    ``deviation`` is the squared distance from the centre times the squared number
    of points; it is NULL if it doesn't fit into 64 bits.
    """
    width, kept = len(model.sums), model.directions.shape[1]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), width)
            far = model.centred(points)
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            where = pa.array(np.repeat(np.arange(len(points)), kept))
            columns = [
                batch.column(key).take(where),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(points))),
                pa.array((far**2).sum(axis=1), mask=~fits).take(where),
                pa.array(model.apply(points).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "component", "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "point").mapInArrow(expand, f"`{key}` {kind}, component int, deviation long, whitened double")


def on_grid(vector: Column) -> Column:
    """A vector's place on the grid in whole steps; NULL if it is NULL or empty, or holds a NULL, non-finite or huge component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS) + ORIGIN))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of all usable vectors, fitted on the distinct ones.

    Vectors are rounded down to a grid first. Those that :func:`on_grid` leaves out take no part, nor do
    those of another length than most (of equally frequent lengths, the largest counts). Repeated rows
    and rows without vec_id give results like any other. If fewer axes vary than ``components``, there are
    fewer components; a table without usable vectors, or with a single distinct one, gives no rows.
    """
    points = vectors.select(F.col("vec_id").cast("long"), on_grid(F.col("vector")).alias("point")).where("point IS NOT NULL")
    lengths = points.groupBy(F.size("point").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    points = points.where(F.size("point") == (lengths["width"] if lengths else 0))
    distinct = stage(points.select("point").distinct(), "whitening-points")
    model = fit(distinct, components) or Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    explained = F.array(*[F.lit(float(part)) for part in model.explained]).cast("array<double>")
    return whiten(points, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(identity_error(distinct, model)).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding in whitened components."""
    return whiten_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
