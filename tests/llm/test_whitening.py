"""Spectrum slicing and whitening against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from reelgrid.llm.spectrum import count_above, leading_eigenpairs
from reelgrid.llm.whitening import whiten


def symmetric(values: np.ndarray) -> np.ndarray:
    turned, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(len(values), len(values))))
    return (turned * values) @ turned.T


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-6, 40), np.repeat([3.0, 2.0, 1.0], 7), 1 + 1e-9 * np.arange(20.0), np.array([4.0, 1.0, 0, 0, 0]), np.array([2.0]),
    np.array([5.0, -5.0, 1.0, -1.0])])
def test_leading_eigenpairs(values):
    matrix = symmetric(values)
    ordered = np.sort(values)[::-1]
    for shift in (-0.3, 0.37, 1.4, 2.6):
        assert count_above(matrix, shift) == (values > shift).sum()
    found, vectors = leading_eigenpairs(matrix, 12)
    assert len(found) == min(12, (values > 1e-9).sum())
    assert np.allclose(found, ordered[:len(found)], rtol=0, atol=1e-13 * ordered[0] * len(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * ordered[0] * len(values))


def test_coordinates_have_unit_variance_over_distinct_vectors(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 0] + 0.5
    rows = [(i, [float(v) for v in vector], 1) for i, vector in enumerate(base)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(200)]  # one vector is very common
    odd = [(None, rows[1][1], 1), (1, rows[1][1], 1), (2000, None, 1), (2001, [], 1), (2002, [1.0], 1), (2003, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1),
           (2004, [float("nan")] * 6, 1), (2005, [float("inf")] * 6, 1), (2006, [1e300] * 6, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component int")
    found = whiten(vectors).toPandas()
    whole = {r[0]: np.floor(np.array(r[1]) * 64).astype(np.int64) + 1_000_000 for r in rows}
    distinct = np.unique(list(whole.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert len(found) == (len(rows) + 2) * 5 and set(found["component"]) == {1, 2, 3, 4, 5}  # the last dimension does not vary
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), values[:5] / values.sum())
    by_id = found.dropna().drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    first = by_id.loc[list({tuple(v): i for i, v in whole.items()}.values())].to_numpy()
    assert np.allclose(first.T @ first / n, np.eye(5), atol=1e-9)
    deviations = dict(zip(found["vec_id"], found["deviation"]))
    assert all(deviations[i] == ((n * x - sums) ** 2).sum() for i, x in whole.items())


def test_without_variance_there_are_no_coordinates(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
