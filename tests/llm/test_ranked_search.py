"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from tillsight.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(documents, items, k=10):
    """(item, rank, document, score) from (id, text) lists; of equal ids the best counts."""
    bags = [(i, Counter(terms(text))) for i, text in documents]
    n = sum(1 for _, bag in bags if bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    out = set()
    for item, text in items:
        best = {}
        for i, bag in bags:
            damping = 25 + 75 * sum(bag.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * damping)) for t in terms(text) if t in bag)
            if score > 0 and i is not None:
                best[i] = max(best.get(i, 0), score)
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        out |= {(item, rank, i, score) for rank, (i, score) in enumerate(ranked, 1)}
    return out


def test_stored_tables(spark, sf0001):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    rows = queries.ranked_documents(spark, sf0001)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in rows.collect()} == plain(read("documents", "doc_id"), read("benchmark", "item_id"))


@pytest.mark.parametrize("limits", [(16_384, 256, 256), (40, 4, 2)])
def test_shards_and_trees(spark, monkeypatch, limits):
    for name, value in zip(("SHARD_ROWS", "LEAF_ROWS", "GROUP_ROWS"), limits):
        monkeypatch.setattr(ranked_search, name, value)
    # Made-up texts with copies, repeated words, empty ones and some beyond ASCII.
    words = "Red red green blue Äpfel äpfel x1 x2 日本 token a b c d e f g".split()
    documents = [(i, "; ".join(words[(i * j * j + j) % (3 + i % 15)] for j in range(1, 3 + i % 23))) for i in range(120)]
    documents += [(500, None), (501, ""), (502, "..."), (503, documents[5][1]), (5, documents[6][1]), (None, "red x1"), (504, "b " * 4000)]
    items = [(1, "red GREEN x1"), (2, "Äpfel äpfel äpfel b"), (3, "unknown"), (4, None), (5, "日本, c d e f g")]
    df = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([*items, (None, "red"), items[0]], "item_id long, text string")
    rows = ranked_search.rank_documents(df, wanted).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain(documents, items)
    assert ranked_search.rank_documents(df.where("false"), wanted).count() == 0
    assert ranked_search.rank_documents(df, wanted.where("false")).count() == 0


def test_distant_nodes_stay_closed():
    import numpy as np

    # Made-up vectors in tight groups: a query near one group needs to see no other.
    rng = np.random.default_rng(1)
    group = np.repeat(np.arange(16), 256)
    values = rng.integers(500_000, 500_100, 4 * len(group))
    columns = (group[:, None] * 4 + np.arange(4)).ravel()
    tree = ranked_search.BallTree(np.arange(len(group)), np.arange(0, len(columns) + 1, 4), columns, values, np.ones(64))
    far = [node for node, (ids, *_) in tree.leaves.items() if group[ids].min() > 0]
    for node in far:
        del tree.leaves[node]
    ids, scores = tree.search(np.arange(4), np.array([900, 800, 700, 600]), 5)
    exact = values.reshape(-1, 4)[group == 0] @ np.array([900, 800, 700, 600])
    assert sorted(scores, reverse=True) == sorted(exact, reverse=True)[:5] and len(far) > 10
