"""Whitening against a dense computation over all rows at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lede.llm.whitening import grid_vector, is_finite, whiten_vectors

SCHEMA = "vec_id long, vector array<float>, n string"


def expected(vectors):
    """Exact moments by Python integers, components by a singular value decomposition."""
    n, sums = len(vectors), [sum(column) for column in zip(*vectors)]
    deviations = [sum((n * x - s) ** 2 for x, s in zip(vector, sums)) for vector in vectors]
    centred = np.array([[n * x - s for x, s in zip(vector, sums)] for vector in vectors]) / n
    _, singular, axes = np.linalg.svd(centred, full_matrices=False)
    return n, deviations, centred @ axes.T / singular * n**0.5, singular**2 / (singular**2).sum()


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors(spark, by_count):
    random = np.random.default_rng(1)
    floats = (random.normal(size=(60, 5)) @ random.normal(size=(5, 5))).astype(np.float32)
    floats = np.concatenate([floats, floats[:1].repeat(40, 0)])  # one vector has a good part of all rows
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i, vector, "own") for i, vector in enumerate([*floats.tolist(), *odd])] + [(None, floats[1].tolist(), None)]
    vectors = spark.createDataFrame(rows, SCHEMA).where(is_finite(F.col("vector"))).withColumn("vector", grid_vector(F.col("vector")))
    found = {row.vec_id: row for row in whiten_vectors(vectors, by_count).collect()}
    assert set(found) == {None, *range(100)}
    grid = [tuple(int(np.floor(64 * float(x))) + 1_000_000 for x in vector) for vector in [*floats, floats[1]]]
    fitted = grid if by_count else sorted(set(grid))
    n, deviations, whitened, explained = expected(fitted)
    for vec_id, vector in zip([*range(100), None], grid):
        row, at = found[vec_id], fitted.index(vector)
        assert (row.n, row.deviation) == (n, deviations[at])
        assert np.allclose(np.abs(row.whitened), np.abs(whitened[at])) and np.allclose(row.explained, explained)
        assert row.identity_error < 1e-9


def test_constant_short_and_mixed_vectors(spark):
    """Without variance there is nothing to scale; lengths are fitted apart; huge entries have no 64-bit deviation."""
    vectors = [[7, 7], [7, 7], [1, 2, 3], [1, 4, 3], [], [1 << 40], [-(1 << 40)]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    found = {row.vec_id: row for row in whiten_vectors(frame).collect()}
    assert len(found) == len(vectors)
    assert found[0].n == 1 and found[0].whitened == [0, 0] and found[0].explained == [0, 0]
    assert found[2].n == 2 and np.allclose(np.abs(found[2].whitened), [1, 0, 0]) and found[2].deviation == 4
    assert found[4].whitened == [] and found[5].deviation is None and found[5].identity_error < 1e-9
    assert whiten_vectors(frame.where("false")).count() == 0
