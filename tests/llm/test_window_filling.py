"""Filling windows: every token lies in one place, and no window has padding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillsight.llm import queries, window_filling


def test_combinations_are_all_that_fill_a_window():
    histogram = np.ones(13, np.int64)
    histogram[5] = 0
    found = {tuple(c) for c in window_filling.combinations_filling(12, histogram).tolist()}
    lengths = [n for n in range(13) if n != 5]
    assert found == {(a, b, c) for a in lengths for b in lengths for c in lengths if a >= b >= c and a + b + c == 12 and (b or not c)}


def test_repeats_reproduce_a_histogram_that_can_be_filled():
    # 40 windows of 700 + 1348, 25 of 1000 + 600 + 448 and 10 full ones.
    histogram = np.zeros(2049, np.int64)
    histogram[[700, 1348, 1000, 600, 448, 2048]] = 40, 40, 25, 25, 25, 10
    combinations = window_filling.combinations_filling(2048, histogram)
    repeats = window_filling.solve_repeats(combinations, histogram)
    assert {tuple(c): round(r) for c, r in zip(combinations.tolist(), repeats) if r > 0.5} == {(1348, 700, 0): 40, (1000, 600, 448): 25, (2048, 0, 0): 10}
    assert len(window_filling.plan_windows(histogram).edges) == 0


def test_fit_is_near_the_best_there_is():
    # Compared with exact coordinate descent, one combination after the other.
    rng = np.random.default_rng(2)
    histogram = rng.integers(0, 50, 33)
    histogram[0] = 0
    combinations = window_filling.combinations_filling(32, histogram)
    incidence = np.zeros((33, len(combinations)))
    for column, lengths in enumerate(combinations.tolist()):
        for n in lengths:
            incidence[n, column] += n > 0
    best = np.zeros(len(combinations))
    for _ in range(500):
        for column in range(len(best)):
            left = histogram - incidence @ best
            best[column] = max(0.0, best[column] + incidence[:, column] @ left / (incidence[:, column] @ incidence[:, column]))
    error = lambda x: np.square(histogram - incidence @ x).sum()
    assert error(window_filling.solve_repeats(combinations, histogram)) <= error(best) + 0.02 * np.square(histogram).sum()


@pytest.mark.parametrize("n", [0, 1, 2, 300, 40_000])
def test_plan_places_every_token_once(n):
    lengths = np.sort(np.minimum(np.random.default_rng(n).lognormal(5.5, 1, n).astype(np.int64) + 1, 2048))
    histogram = np.bincount(lengths, minlength=2049)
    plan = window_filling.plan_windows(histogram)
    numbers = np.arange(n) - np.searchsorted(lengths, lengths)
    document, before, length, sequence, offset = plan.cut(plan.places(lengths, numbers), lengths)
    assert np.array_equal(np.bincount(document, length, minlength=n), lengths)
    order = np.lexsort((offset, sequence))
    follows = np.diff(sequence[order]) == 0
    assert np.array_equal(offset[order][1:], np.where(follows, (offset + length)[order][:-1], 0)[: max(len(order) - 1, 0)]) and not offset[order][:1].any()
    totals = np.bincount(sequence, length).astype(int)
    not_full = totals[totals != 2048]
    assert all(t & (t - 1) == 0 for t in not_full.tolist()) and len(set(not_full)) == len(not_full)


def check_pieces(rows, texts, tokenizer):
    """Pieces against the tokenizers library; returns the tokens per sequence."""
    by_document, by_sequence = {}, {}
    for row in rows:
        by_document.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert set(by_document) == set(texts)
    for doc_id, pieces in by_document.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        at = 0
        for row in sorted(pieces, key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(np.array(ids[at : at + row.length], "<u4").tobytes())
            at += row.length
        assert at == len(ids)
    totals = []
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        totals.append(at)
    return totals


def test_stored_documents(spark, sf0001):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    totals = check_pieces(queries.window_filling_documents(spark, sf0001).collect(), texts, tokenizer)
    assert all(t == 2048 or t & (t - 1) == 0 for t in totals)


def test_odd_rows(spark):
    # Made-up texts; the table has a column named like one of the result's.
    texts = [None, "", "a", "word " * 5000, "the same", "the same"]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = window_filling.fill_windows(df, queries.vocabulary_path()).collect()
    assert {r.doc_id for r in rows} == set(range(6)) and sum(r.length for r in rows if r.doc_id in (0, 1)) == 2
    assert sum(len(r.tokens) for r in rows) == 4 * sum(r.length for r in rows)
    assert window_filling.fill_windows(df.where("false"), queries.vocabulary_path()).count() == 0
    twice = window_filling.fill_windows(df.where("doc_id = 3").unionByName(df.where("doc_id = 3")), queries.vocabulary_path()).collect()
    assert sum(r.length for r in twice) == 2 * twice[0].doc_tokens
