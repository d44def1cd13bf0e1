"""Links between similar documents against comparing all pairs."""

import random
import re

import pytest

from tillsight.llm import queries, similar


def brute(texts):
    """(set size, smallest reachable id, number of links) of every text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] if len(words) >= 5 else [tuple(words)] if words else []
        sets[i] = frozenset(runs)
    where = {}
    for i, own in sets.items():
        for run in own:
            where.setdefault(run, set()).add(i)
    links = {}
    for i, own in sets.items():
        near = set().union(*(where[run] for run in own)) - {i} if own else set()
        links[i] = {j for j in near if 100 * len(own & sets[j]) >= 75 * len(own | sets[j])}
    least = {}
    for i in sorted(texts):
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in least:
                least[j] = i
                waiting += links[j]
    return {i: (len(sets[i]), least[i], len(links[i])) for i in texts}


def made_up_texts():
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefgh") + rng.choice("ijklmnopé") + str(rng.randint(0, 30))
    texts = [None, "", " \t\n", "one", "One", "one two three four", "one two three four five", "x\x1cy\xa0z a b c"]
    for size in (8, 30, 200, 400):
        base = [word() for _ in range(size)]
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    shared = " ".join(word() for _ in range(30))
    texts += [" ".join(word() for _ in range(60)) + " " + shared for _ in range(60)]
    return dict(enumerate(texts + texts[:30]))


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(similar, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(similar, "SLICE_COLUMNS", 64)
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 1, "k") for i, t in texts.items()], "doc_id long, text string, node int, keys string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar.link_similar(df).collect()}
    assert got == brute(texts)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(4, "a b"), (4, "a b"), (2, "c")], "doc_id long, text string")
    assert sorted(tuple(r) for r in similar.link_similar(df).collect()) == [(2, 1, 2, 0), (4, 1, 4, 1), (4, 1, 4, 1)]
    assert similar.link_similar(df.where("false")).count() == 0


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in queries.linked_documents(spark, sf001).collect()}
    assert got == brute(texts)
