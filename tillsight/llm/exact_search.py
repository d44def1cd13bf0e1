"""Exact top-k search over integer vectors by MaxScore.

Components are the terms of an index, and a shard holds one posting list per term.
From the shard's largest and smallest component of each term follows how much a
term can add to a query's score.  The terms that can add most are essential: their
postings are read for every vector.  The others are looked up only for vectors that
could still be among the best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.vectors import bar_of, best_of, search_blocks

#: Terms looked up between two tests of which vectors are still competitive.
STEP = 8


def max_score(ids: np.ndarray, items: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best inner products of every query within one shard.

    Sums are exact: whole numbers in double precision below 2**53, else in 64 bits.
    """
    if np.abs(items).max(initial=0) * np.abs(queries).max(initial=0) * items.shape[1] >= 1 << 53:
        items, queries = items.astype(np.int64), queries.astype(np.int64)
    postings = np.ascontiguousarray(items.T)
    top, bottom = postings.max(axis=1), postings.min(axis=1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query in zip(query_ids, queries):
        most, least = np.maximum(query * top, query * bottom), np.minimum(query * top, query * bottom)
        order = np.argsort(least - most)
        rest = np.append(np.cumsum((most)[order][::-1])[::-1], 0.0)
        others = np.flatnonzero(ids != query_id)
        if not len(others):
            continue
        # Whole scores of the vectors that lead after the first terms set the bar.
        essential = _essential_terms((most - least)[order])
        scores = query[order[:essential]] @ postings[order[:essential]]
        scores = scores[others]
        leaders = others[np.argpartition(-scores, min(4 * k, len(scores)) - 1)[: 4 * k]]
        whole = items[leaders] @ query
        bar = bar_of(ids[leaders], whole, k)
        at = essential
        while True:
            competitive = scores + rest[at] >= bar
            others, scores = others[competitive], scores[competitive]
            if at == len(order):
                break
            terms = order[at : at + STEP]
            scores = scores + query[terms] @ postings[np.ix_(terms, others)]
            at += len(terms)
        best = best_of(ids[others], scores, k)
        out.append((np.full(len(best), query_id), ids[others[best]], scores[best]))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    found, vec_ids, scores = map(np.concatenate, zip(*out))
    return found, vec_ids, scores.astype(np.int64)


def _essential_terms(ranges: np.ndarray) -> int:
    """How many of the terms, widest range first, make up half of all that scores can differ by."""
    return int(np.searchsorted(np.cumsum(ranges), ranges.sum() / 2)) + 1 if ranges.any() else len(ranges)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every query the ``k`` vectors with the largest integer inner product.

    Components become ``floor(scale * x)``.  Rows: query_id, rank from 1, vec_id,
    score; ties go to the smaller id; the query itself is left out.  See
    ``search_blocks`` for nulls and repeated ids.
    """
    whole = vectors.withColumn(vector_column, F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale)).cast("double")))
    return search_blocks(whole, is_query, max_score, k, "long", id_column, vector_column)
