"""Searching a set of query vectors against all vectors, block by block.

Vectors are dealt into shards and queries into groups, both of bounded size.  Every
query group meets every shard in a task of its own, which returns the best few of
the shard per query; these are merged afterwards.  How a shard is searched is up to
the caller.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard and queries per group.  Small tables are cut further, down to the
#: smallest shard, so that all cores take part.
SHARD_ROWS, SMALLEST_SHARD = 32_768, 4_096
GROUP_ROWS = 8_192

#: (shard ids, shard matrix, query ids, query matrix, k) to (query ids, vector ids, scores).
ShardSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` ids with the best scores, best first, ties to the smaller id.

    An id that occurs several times counts once, with its best score.
    """
    order = np.lexsort((-scores, ids))
    own = order[np.append(True, ids[order[1:]] != ids[order[:-1]])] if len(order) else order
    return own[np.lexsort((ids[own], -scores[own]))[:k]]


def bar_of(ids: np.ndarray, scores: np.ndarray, k: int) -> float:
    """The score that ``k`` different ids reach, or less than any if there are fewer."""
    best = best_of(ids, scores, k)
    return scores[best[-1]] if len(best) == k else -np.inf


def search_blocks(vectors: DataFrame, is_query: Column, search: ShardSearch, k: int, score_type: str, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best (query_id, rank, vec_id, score) of every query.

    Vectors that are null, empty or hold a null or non-finite component take no part, nor
    do those of another length than most (of equally frequent lengths, the longest
    counts).  Rows that share an id are one item with several
    vectors: it is never found for itself and found at most once per query, by its
    best score.  Other columns are left out.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    by_length = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if(F.coalesce("is_query", F.lit(False))))
    size, n_vectors, n_queries = by_length.orderBy(F.desc("n"), F.desc("size")).first() or (0, 0, 0)
    usable = usable.where(F.size("vector") == size)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards, groups = max(-(-n_vectors // SHARD_ROWS), min(cores, n_vectors // SMALLEST_SHARD), 1), -(-n_queries // GROUP_ROWS) or 1
    spread = F.xxhash64("vec_id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda n: F.pmod(spread, F.lit(n)).cast("int")
    # Repeated rows would all meet in one shard.
    items, wanted = (rows.select("vec_id", "vector").dropDuplicates() for rows in (usable, usable.where("is_query")))
    shard = items.select("vec_id", "vector", one_of(shards).alias("shard"), every(groups).alias("group"))
    group = wanted.select("vec_id", "vector", every(shards).alias("shard"), one_of(groups).alias("group"))

    def run(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if items.empty or queries.empty:
            found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        else:
            found = search(items.vec_id.to_numpy(), np.stack(items.vector), queries.vec_id.to_numpy(), np.stack(queries.vector), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    # A fixed number of partitions, as shards are small in bytes but long to search.
    shard, group = (rows.repartition(2 * shards * groups, "shard", "group") for rows in (shard, group))
    found = shard.groupBy("shard", "group").cogroup(group.groupBy("shard", "group")).applyInPandas(run, f"query_id long, vec_id long, score {score_type}")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
