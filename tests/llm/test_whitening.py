"""Components equal those of a plain eigendecomposition, and whitened vectors are uncorrelated."""

import math
import os

import numpy as np
import pytest

from keyhaven.llm import jobs, whitening


def plain(vectors):
    """Counts, sums, eigenvalues and components of the distinct vectors, in one place."""
    kept = [v for v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    steps = [tuple(math.floor(c * 256) for c in v) for v in kept]
    distinct = np.array(sorted(set(steps)))
    centred = distinct - distinct.sum(0) / len(distinct)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    return len(distinct), distinct.sum(0), values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_equals_a_plain_eigendecomposition(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(os.path.join(tables, "embeddings.parquet")).collect()
    n, sums, values, axes = plain([r.embedding for r in rows])
    wanted = {}
    for r in rows:
        if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding):
            steps = np.array([math.floor(c * 256) for c in r.embedding])
            wanted.setdefault(r.vec_id, []).append(
                (sum(int(v) ** 2 for v in n * steps - sums), np.abs((steps - sums / n) @ axes[:, :4] / np.sqrt(values[:4]))))
    made = jobs.whitened_embeddings(spark, tables).collect()
    assert len(made) == 4 * sum(map(len, wanted.values()))
    assert {r.n for r in made} == {n} and {r.component for r in made} == {1, 2, 3, 4}
    for r in made:
        near = [w for d, w in wanted[r.vec_id] if d == r.deviation]
        assert any(abs(abs(r.whitened) - w[r.component - 1]) < 1e-8 for w in near)
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-10


def test_small_variances_stay_exact_beside_large_ones(spark):
    draw = np.random.default_rng(3)
    sizes = np.array([1e6, 1e3, 1.0, 30.0, 0.0])
    rows = (draw.normal(size=(3000, 5)) * sizes + 1e4).tolist()
    vectors = spark.createDataFrame([(v, 1) for v in rows] + [(rows[0], 1)] * 500, "embedding array<double>, whitened int")
    model, error = whitening.fit(vectors)
    assert model.count == 3000 and len(model.variances) == 4 and error < 1e-9
    assert np.allclose(model.axes.T @ model.axes, np.eye(4), atol=1e-12)
    assert np.allclose(np.sqrt(model.variances) / 256, [1e6, 1e3, 30.0, 1.0], rtol=0.1)
    assert whitening.whiten(vectors, model).select("row.whitened").count() == 3500


def test_empty_equal_and_short_tables(spark):
    def made(rows):
        vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
        model, error = whitening.fit(vectors)
        return model, error, whitening.whiten(vectors, model).collect()

    odd = [None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    assert made([]) == made(odd) == made([[1.0, 2.0]] * 5) == (None, None, [])
    model, error, rows = made([[1.0, 2.0], [3.0, 2.0], *odd])
    assert len(model.variances) == 1 and error < 1e-12 and [abs(r.whitened[0]) for r in rows] == [1.0, 1.0]
    with pytest.raises(ValueError, match="length"):
        made([[1.0, 2.0], [1.0]])


def test_squares_beyond_64_bits_are_null():
    edge = 3037000499  # the largest whole number whose square fits
    assert whitening._squares(np.array([[edge, 0], [edge, edge], [1 << 40, 0], [3, 4]])).to_pylist() == [edge ** 2, None, None, 25]
