"""Repeated passages against indexing every string of a corpus."""

import hashlib
import random
import re

import pytest

from tillsight.llm import queries, repeats


def brute(texts, length):
    """Kept bytes and spans per text, from all strings of ``length`` bytes."""
    starts = {}
    for i, data in enumerate(texts):
        for at in range(len(data) - length + 1):
            starts.setdefault(data[at : at + length], []).append((i, at))
    marks = [bytearray(len(data)) for data in texts]
    for places in starts.values():
        if len(places) > 1:
            for i, at in places:
                marks[i][at : at + length] = b"\1" * length
    out = []
    for data, mark in zip(texts, marks):
        spans = [at for at in range(len(data)) if mark[at] and not (at and mark[at - 1])]
        out.append((len(data), sum(mark), len(spans), bytes(b for b, m in zip(data, mark) if not m)))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (12, 20, 40, 60)]
    texts = ["", None, "x", "ab" * 90, "ab" * 100, "z" * 300, prose(50)]
    for _ in range(120):
        parts = [prose(rng.randint(0, 30)) for _ in range(3)]
        for k in (0, 1):
            passage = rng.choice(passages)
            start, stop = sorted((rng.randint(0, len(passage)), rng.randint(0, len(passage))))
            parts.insert(2 * k + 1, passage if rng.random() < 0.5 else passage[start:stop])
        texts.append(" ".join(parts))
    return texts + texts[6:20]


@pytest.mark.parametrize("max_group", [20_000, 3])
def test_equals_brute_force(spark, monkeypatch, max_group):
    monkeypatch.setattr(repeats, "MAX_GROUP", max_group)
    texts = made_up_texts(max_group)
    df = spark.createDataFrame([(i, t, b"x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept binary, hash int").repartition(5)
    want = brute([(t or "").encode() for t in texts], 60)
    rows = repeats.remove_repeats(df, length=60).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = (row.n_bytes, sum(s.stop - s.start for s in row.spans), len(row.spans), bytes(row.kept))
        assert got == want[row.doc_id], row.doc_id


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "0123456789" * 3), (1, "0123456789" * 3), (1, "other text")], "doc_id long, text string")
    rows = sorted((r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(df, length=20).collect())
    assert rows == [(10, b"other text"), (30, b""), (30, b"")]
    assert repeats.remove_repeats(df.where("false"), length=20).count() == 0


def test_stored_documents(spark, sf0001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    want = dict(zip(texts, brute(list(texts.values()), 400)))
    for row in queries.repeated_passages(spark, sf0001).collect():
        n_bytes, n_removed, n_spans, kept = want[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (n_bytes, n_removed, n_spans, hashlib.sha256(kept).hexdigest())


def test_texts_that_begin_with_nul(spark):
    rng = random.Random(8)
    core = "".join(rng.choice("abc") for _ in range(24))
    # Made-up texts: equal passages behind different numbers of zero bytes.
    texts = ["\0" * rng.randint(0, 25) + core[: rng.randint(15, 24)] + "".join(rng.choice("\0xy") for _ in range(rng.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = brute([t.encode() for t in texts], 40)
    assert sum(w[1] for w in want) > 0
    for row in repeats.remove_repeats(df, length=40).collect():
        assert bytes(row.kept) == want[row.doc_id][3], row.doc_id


def plain_passages(texts, n_words, length):
    """Kept bytes per text, from all runs of words and all strings with few of them."""
    marks, places = [bytearray(len(t)) for t in texts], {}
    for i, data in enumerate(texts):
        found = [m.span() for m in re.finditer(rb"[^\t-\r ]+", data)]
        for k in range(len(found) - n_words + 1):
            run = found[k : k + n_words]
            places.setdefault(tuple(data[a:b] for a, b in run), []).append((i, run[0][0], run[-1][1]))
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if len(re.findall(rb"[\t-\r ](?=[^\t-\r ])", string)) <= n_words:
                places.setdefault(string, []).append((i, at, at + length))
    for same in places.values():
        if len(same) > 1:
            for i, start, stop in same:
                marks[i][start:stop] = b"\1" * (stop - start)
    return [bytes(b for b, m in zip(data, mark) if not m) for data, mark in zip(texts, marks)]


@pytest.mark.parametrize("max_group", [20_000, 3])
def test_passages_by_words_and_bytes(spark, monkeypatch, max_group):
    monkeypatch.setattr(repeats, "MAX_GROUP", max_group)
    rng = random.Random(max_group)
    word = lambda size: "".join(rng.choice("abcdeé") for _ in range(size))
    # Made-up passages of words of all sizes, and of signs without spaces.
    prose = lambda n, size=6: rng.choice([" ", " ", "\n  "]).join(word(rng.randint(1, size)) for _ in range(n))
    signs = lambda n: "".join(rng.choice("春眠不觉晓处闻啼鸟夜来风雨声") for _ in range(n))
    passages = [prose(15), prose(14, 2), prose(13, 14), prose(30), prose(8, 30), signs(40), signs(90)]
    texts = ["", None, " ", "x", "z" * 300, "a " * 80, prose(40)]
    for _ in range(150):
        parts = [rng.choice([prose, signs])(rng.randint(0, 20)) for _ in range(3)]
        for k in (0, 1):
            passage = rng.choice(passages)
            start, stop = sorted((rng.randint(0, len(passage)), rng.randint(0, len(passage))))
            parts.insert(2 * k + 1, passage if rng.random() < 0.6 else passage[start:stop])
        texts.append(rng.choice(["", " "]).join(parts))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    want = plain_passages([(t or "").encode() for t in texts], 15, 120)
    rows = repeats.remove_repeated_passages(df, 15, length=120).collect()
    assert len(rows) == len(texts) and sum(map(len, want)) < 0.8 * sum(r.n_bytes for r in rows)
    for row in rows:
        assert bytes(row.kept) == want[row.doc_id], row.doc_id


def test_white_space_within_a_passage_may_differ(spark):
    words = [f"w{i}" for i in range(51)]
    df = spark.createDataFrame([(1, "one " + " ".join(words)), (2, "\n".join(words) + " two"), (3, " ".join(words[1:]))], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeated_passages(df, 51).collect()}
    assert kept == {1: "one ", 2: " two", 3: " ".join(words[1:])}
