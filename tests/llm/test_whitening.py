"""Whitening against a plain eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from tillsight.llm import queries, whitening


def plain(vectors, k=4):
    """(distinct vectors, mean, components, variances, total) by numpy's own decomposition."""
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(distinct))
    return distinct, distinct.mean(axis=0), components[:, ::-1][:, :k], values[::-1][:k], values.sum()


def check(rows, whole_by_id, components=4):
    distinct, mean, axes, values, total = plain(np.array(list(whole_by_id.values())), components)
    sums = distinct.sum(axis=0)
    assert len(rows) == components * len(whole_by_id)
    signs = {}
    for row in rows:
        vector, i = whole_by_id[row.vec_id], row.component - 1
        expected = (vector - mean) @ axes[:, i] / np.sqrt(values[i])
        if abs(expected) > 0.1:
            sign = signs.setdefault(i, np.sign(expected * row.whitened))
        assert abs(row.whitened - signs.get(i, 1) * expected) < 1e-8 or abs(expected) <= 0.1
        assert row.n == len(distinct) and row.deviation == sum((len(distinct) * int(x) - int(s)) ** 2 for x, s in zip(vector, sums))
        assert abs(row.explained - values[i] / total) < 1e-9 and row.identity_error < 1e-9


def test_stored_vectors(spark, sf0001):
    found = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    check(queries.whitened_vectors(spark, sf0001).collect(), {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in found})


@pytest.mark.parametrize("shard_rows", [2048, 7])
def test_spectra_of_many_tasks(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(whitening, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((150, 6)) * [1, 2, 3, 4, 5, 0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(200, vectors[0].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    check(whitening.whiten(df, whitening.fit_whitening(df)).collect(), whole)


def test_updates_equal_a_decomposition():
    rng = np.random.default_rng(5)
    # Some directions without variance, some with the same.
    vectors = rng.integers(-9, 9, (60, 8)) * [1, 1, 0, 0, 3, 5, 5, 1]
    one, other = whitening.Spectrum.empty(8), whitening.Spectrum.empty(8)
    for i, vector in enumerate(vectors):
        (one if i % 3 else other).add(vector)
    one.merge(other)
    centred = vectors - vectors.mean(axis=0)
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(8), atol=1e-10)
    assert np.allclose(one.vectors * one.values @ one.vectors.T, centred.T @ centred, atol=1e-3)


def test_odd_rows(spark):
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0, 2.0, 3.0]), (7, [0.5, 0.0]), (8, [-0.5, 0.0]), (8, [0.25, 0.0]), (None, [0.5, 0.0])]
    df = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    rows = whitening.whiten(df, whitening.fit_whitening(df)).collect()
    # The second direction has no variance, so there is one component.
    assert sorted((r.vec_id or 0, r.component, r.n) for r in rows) == [(0, 1, 3), (7, 1, 3), (8, 1, 3), (8, 1, 3)]
    for some in (df.where("false"), df.where("vec_id < 6")):
        assert whitening.whiten(some, whitening.fit_whitening(some)).count() == 0
    alone = df.where("vec_id = 7")
    assert whitening.whiten(alone, whitening.fit_whitening(alone)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    df = spark.createDataFrame([(1, [4e6, 0.0]), (2, [-4e6, 1.0]), (3, [0.0, 5.0])], "vec_id long, embedding array<double>")
    rows = {(r.vec_id, r.component): r.deviation for r in whitening.whiten(df, whitening.fit_whitening(df)).collect()}
    assert rows[1, 1] is None and rows[3, 1] == (3 * 1280 - 1536) ** 2
