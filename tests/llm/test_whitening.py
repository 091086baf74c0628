"""Embedding whitening against a dense eigenvalue solver, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from recinto.llm import whitening

SCHEMA = "vec_id long, vector array<double>, point int, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA)


def test_whitened_vectors_match_a_dense_solver(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(3, 0.3, 20)) @ np.linalg.qr(rng.standard_normal((20, 20)))[0]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 20, [inf] * 20, [None] * 20, [1e300] * 20, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3, vectors[3].tolist()), (None, vectors[4].tolist()), *((1000 + i, v) for i, v in enumerate(odd))]
    got = whitening.whiten_vectors(table(spark, rows)).toPandas()
    assert len(got) == 402 * 16 and set(got["n"]) == {400} and got["identity_error"].max() < 1e-9

    points = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = points - points.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    values, axes = values[::-1], axes[:, ::-1]
    far = 400 * points - points.sum(axis=0)
    one = got[got["vec_id"].between(5, 399)].sort_values(["vec_id", "component"])
    assert (one["deviation"].to_numpy().reshape(-1, 16)[:, 0] == (far**2).sum(axis=1)[5:]).all()
    assert np.allclose(one["explained"].to_numpy()[:16], values[:16] / values.sum(), rtol=1e-9)
    want = (centred @ axes[:, :16] / np.sqrt(values[:16]))[5:]
    found = one["whitened"].to_numpy().reshape(-1, 16)
    assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-8)


@pytest.mark.parametrize("spread", [[1.0], [2.0, 2.0, 2.0, 1.0], [1e6, 1.0, 1e-3], [1.0, 0.0, 0.0], list(range(1, 90))])
def test_solver_finds_unit_spread_for_any_variances(spread):
    """Equal, tiny and missing variances included."""
    rng = np.random.default_rng(len(spread))
    rows = np.linalg.qr(rng.standard_normal((300, len(spread))))[0] * spread
    model = whitening.solve(np.linalg.qr(rows, mode="r"), 300, np.zeros(len(spread), np.int64), 100)
    white = rows @ model.directions
    kept = sum(s > 0 for s in spread)
    assert white.shape[1] == kept and np.allclose(white.T @ white / 300, np.eye(kept), atol=1e-7)
    assert np.allclose(model.explained, sorted(np.square(spread, dtype=float), reverse=True)[:kept] / np.square(spread, dtype=float).sum())


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten_vectors(table(spark, rows)).count() == 0


def test_huge_deviations_are_missing_not_wrong(spark):
    rows = [(i, [float(i % 2) * 1e9, float(i)]) for i in range(4)]
    got = whitening.whiten_vectors(table(spark, rows)).toPandas()
    assert len(got) == 8 and got["deviation"].isna().all() and got["identity_error"].max() < 1e-6
