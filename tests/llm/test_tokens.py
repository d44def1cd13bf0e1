"""Encoding, decoding and packing against the tokenizers library."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillsight.llm import bpe, packing, queries

# Made-up texts with odd spacing, endings, scripts and control strings.
TEXTS = [
    None, "", " ", "a  b \n\n c", "don't we'll 'sup ''s x's 're", "naïve 😀 １２ ½ x", "<|endoftext|>", "a <|endoftext|>  <|endoftext|>b ",
    "\x00\x1c\t x\r\n", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "word " * 3000, "the same", "the same",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.vocabulary_path())


def test_encoding_equals_the_library(documents, tokenizer):
    rows = bpe.encode_documents(documents, queries.vocabulary_path()).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ",".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == (TEXTS[row.doc_id] or "") == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_of_the_stored_texts(spark, sf0001, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in queries.encoded_documents(spark, sf0001).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_pieces_hold_all_tokens_without_gaps(documents, tokenizer):
    rows = packing.pack_documents(documents, queries.vocabulary_path(), length=64, end_token=2).collect()
    by_document, by_sequence = {}, {}
    for row in rows:
        if row.doc_id != 3:
            by_document.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, pieces in by_document.items():
        pieces.sort(key=lambda r: r.piece)
        ids = [*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist() == ids
        assert [p.piece for p in pieces] == list(range(len(pieces))) and len(pieces) == -(-len(ids) // 64)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert all(p.length == 64 for p in pieces[1:])
    assert set(by_document) == set(range(len(TEXTS))) - {3}
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_best_fit_takes_the_fullest_that_has_room():
    bins = packing.OpenSequences(10, limit=2)
    assert bins.place(6) == (0, 0) and bins.place(7) == (1, 0)
    assert bins.place(3) == (1, 7)  # fills sequence 1 exactly
    assert bins.place(5) == (2, 0)
    assert bins.place(8) == (3, 0)  # two are open: the fuller one, 0, closes
    assert bins.place(4) == (2, 5)


def test_few_sequences_are_needed():
    sizes = np.random.default_rng(1).integers(1, 1025, 20_000)
    bins = packing.OpenSequences(1024)
    for size in sizes.tolist():
        bins.place(size)
    assert bins.n_made <= 1.02 * sizes.sum() / 1024


def check_places(rows, length):
    """That sequences have no gaps and aren't too long; returns how many there are."""
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    return len(by_sequence)


def test_packed_documents(spark, sf0001, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows, sizes = queries.packed_documents(spark, sf0001).collect(), {}
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        sizes[row.doc_id] = sizes.get(row.doc_id, 0) + row.length
    assert sizes == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    # Best fit of the pieces by falling length, the best that is known to be quick.
    free = []
    for size in sorted((r.length for r in rows), reverse=True):
        fits = [f for f in free if f >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 1024) - size)
    assert check_places(rows, 1024) <= 1.02 * len(free)


def test_many_small_partitions_need_few_more_sequences(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "word " * int(n)) for i, n in enumerate(rng.integers(1, 90, 3000))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    counts = [check_places(packing.pack_documents(df.repartition(n), queries.vocabulary_path(), length=100).collect(), 100) for n in (1, 200)]
    assert counts[1] <= 1.02 * counts[0]


def test_empty_table(documents):
    none = documents.where("false")
    assert bpe.encode_documents(none, queries.vocabulary_path()).count() == 0
    assert packing.pack_documents(none, queries.vocabulary_path()).count() == 0


def test_the_vocabulary_must_exist(documents):
    assert os.path.exists(queries.vocabulary_path())
    with pytest.raises(FileNotFoundError):
        bpe.automaton("/missing/vocabulary.json")
