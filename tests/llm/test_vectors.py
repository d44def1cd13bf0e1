"""Vector searches against comparing all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import exact_search, nearest, queries, vectors


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    made = rng.standard_normal((1200, 24)).astype(np.float32)
    made[100:400] = made[100]  # a large group of equal vectors
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(made)]
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * 24), (2003, [float("inf")] * 24), (2004, [None] * 24), (2005, [0.0] * 24), (7, made[7].tolist())]
    return made, spark.createDataFrame([*rows, *[(i, v, 2.0) for i, v in odd]], "vec_id long, embedding array<float>, score double").repartition(5)


def expected(made, score, k=5):
    out = {}
    for q in range(0, len(made), 50):
        scores = score(made, made[q])
        out[q] = [(i, scores[i]) for i in np.lexsort((np.arange(len(made)), -scores)) if i != q][:k]
    return out


@pytest.mark.parametrize("shard_rows", [100, 100_000])
def test_inner_products_are_exact(table, monkeypatch, shard_rows):
    monkeypatch.setattr(vectors, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vectors, "GROUP_ROWS", 10)
    made, df = table
    whole = np.floor(made.astype(float) * 256)
    want = expected(whole, lambda all_, q: all_ @ q)
    got = {}
    for r in exact_search.top_inner_products(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    # The vector of zeros scores 0 everywhere; no query here has so few better ones.
    assert {q: v for q, v in got.items() if q < 1200} == want


def test_cosines_reach_the_nearest(table):
    made, df = table
    x = made.astype(float)
    want = expected(x, lambda all_, q: all_ @ q / np.linalg.norm(all_, axis=1) / np.linalg.norm(q))
    found = total = 0
    rows = nearest.nearest_by_cosine(df, F.col("vec_id") % 50 == 0).collect()
    assert {r.query_id for r in rows} == set(want) and len(rows) == 5 * len(want)
    for r in rows:
        a, b = x[r.query_id], x[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
        found += r.vec_id in [i for i, _ in want[r.query_id]]
        total += 1
    assert found >= 0.9 * total


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    for search in (exact_search.top_inner_products, nearest.nearest_by_cosine):
        assert [(r.query_id, r["rank"], r.vec_id) for r in search(few, F.col("vec_id") == 1).orderBy("rank").collect()] in ([(1, 1, 0), (1, 2, 2)], [(1, 1, 2), (1, 2, 0)])
        assert search(few.where("false"), F.col("vec_id") == 1).count() == 0
        assert search(few.where("vec_id = 1"), F.col("vec_id") == 1).count() == 0


@pytest.mark.parametrize("search", [exact_search.top_inner_products, nearest.nearest_by_cosine])
def test_repeated_ids_take_one_place(spark, search):
    # Made up: item 1 comes nearest, in equal rows and with slightly different vectors.
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.01])] * 60 + [(1, [1.0, 0.01 + i / 1000]) for i in range(60)] + [(i, [1.0, i / 10]) for i in range(2, 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # Distances grow with the id; inner products tie, so the smaller ids come first.
    assert [r.vec_id for r in search(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_other_lengths_are_left_out(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [9.0, 9.0, 9.0]), (3, [1.0, 0.2]), (4, [5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search in (exact_search.top_inner_products, nearest.nearest_by_cosine):
        assert sorted((r.query_id, r.vec_id) for r in search(df, F.col("vec_id").isin(0, 2)).collect()) == [(0, 1), (0, 3)]


def test_large_sums_stay_exact(spark):
    rows = [(0, [float(1 << 30), 1.0]), (1, [float(1 << 30), 1.0]), (2, [float(1 << 30), 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_search.top_inner_products(df, F.col("vec_id") == 0, scale=1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, (1 << 60) + 2), (1, (1 << 60) + 1)]


def test_stored_vectors(spark, sf001):
    made = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    ids, x = np.array(list(made)), np.array(list(made.values()), float)
    unit, whole = x / np.linalg.norm(x, axis=1, keepdims=True), np.floor(256 * x)
    for query, matrix, least in ((queries.nearest_vectors, unit, 0.9), (queries.best_inner_products, whole, 1.0)):
        found = {(r.query_id, r.vec_id) for r in query(spark, sf001).collect()}
        want = set()
        for q in np.flatnonzero(ids % 50 == 0):
            scores = matrix @ matrix[q]
            want |= {(ids[q], ids[i]) for i in [i for i in np.lexsort((ids, -scores)) if i != q][:5]}
        assert len(found) == len(want) and len(found & want) >= least * len(want)
