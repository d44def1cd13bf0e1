"""Approximate nearest neighbours by randomly rotated one-bit codes.

Vectors of length one are rotated at random, and each component is reduced to its
sign, packed into bits.  With one correction scalar per vector, the bits give an
estimate of a query's cosine and a bound on its error.  Only vectors whose bound
reaches the best ones found so far are compared in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.vectors import bar_of, best_of, search_blocks

#: Standard errors that the bound allows for; larger finds more and compares more.
ERRORS = 2.5
#: Vectors with the best estimates, per wanted neighbour, that set the bar.
LEADERS = 8
SEED = 11


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0]


def one_bit_search(ids: np.ndarray, items: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest by cosine of every query within one shard."""
    size = items.shape[1]
    lengths = np.sqrt((items * items).sum(axis=1))
    rotation = _rotation(size)
    turned = (items / lengths[:, None]) @ rotation
    codes = np.ascontiguousarray(np.packbits(turned > 0, axis=1).T)
    # The cosine between a vector and its own code, and what follows for the error.
    fit = np.abs(turned).sum(axis=1) / np.sqrt(size)
    margin = ERRORS * np.sqrt(np.maximum(1 / fit**2 - 1, 0) / max(size - 1, 1))
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query in zip(query_ids, queries):
        length = np.sqrt((query * query).sum())
        parts = np.zeros(len(codes) * 8)
        parts[:size] = (query / length) @ rotation
        # What each possible byte of a code adds to the sum over its set bits.
        tables = parts.reshape(-1, 8) @ bits.T
        over_set_bits = sum(table[code] for table, code in zip(tables, codes))
        estimate = (2 * over_set_bits - parts.sum()) / np.sqrt(size) / fit
        estimate[ids == query_id] = -np.inf
        n_others = int((ids != query_id).sum())
        if not n_others:
            continue

        def cosines(rows: np.ndarray) -> np.ndarray:
            return (items[rows] * query).sum(axis=1) / (lengths[rows] * length)

        leaders = np.argpartition(-estimate, min(LEADERS * k, n_others) - 1)[: min(LEADERS * k, n_others)]
        known = cosines(leaders)
        bar = bar_of(ids[leaders], known, k)
        chosen = np.flatnonzero((estimate + margin >= bar) & (ids != query_id))
        chosen = np.union1d(chosen, leaders)
        scores = cosines(chosen)
        best = best_of(ids[chosen], scores, k)
        out.append((np.full(len(best), query_id), ids[chosen[best]], scores[best]))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(map(np.concatenate, zip(*out)))


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every query the ``k`` vectors found nearest by cosine, with their exact cosine.

    Rows: query_id, rank from 1, vec_id, score; ties go to the smaller id; the query
    itself is left out.  Vectors of zeros take no part.  See ``search_blocks`` for
    nulls and repeated ids.
    """
    nonzero = vectors.where(F.exists(vector_column, lambda x: x != 0))
    return search_blocks(nonzero, is_query, one_bit_search, k, "double", id_column, vector_column)
