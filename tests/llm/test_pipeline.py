"""The stages of the corpus pipeline on documents made for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = {"en": "the and of house water green small people never found under paper light".split(), "fr": "le la une maison verte petit jamais sous papier monde lumière être où".split()}
    prose = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) if rng.random() < 0.5 else rng.choice(words[lang]) for _ in range(n))
    passage = prose("en", 90)
    rows = [(i, prose("en" if i % 2 else "fr", 80), "en" if i % 2 else "fr") for i in range(60)]
    copy = rows[7][1]
    # The key is made up.
    rows += [(100, copy, "en"), (101, copy + " end", None), (102, prose("en", 50) + " " + passage, "en"), (103, passage + " " + prose("en", 50), "en")]
    rows += [(104, prose("en", 40) + " password=hunter2222 " + prose("en", 40), "en"), (105, None, None), (106, "12345 !!!", None), (107, "", "en")]
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long"), passage


def test_stages(spark, docs):
    df, passage = docs
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = corpus_pipeline.materialize(stage(spark, df, ""), "test")
        assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in df.collect()}
        assert all(r.n_chars == len(r.text) for r in df.collect())
    by_language, by_similarity, by_passage, by_secret = kept.values()
    clean = set(range(60))
    assert set(by_language) == clean | {100, 101, 102, 103, 104}
    assert set(by_similarity) == clean | {102, 103, 104}
    assert set(by_passage) == set(by_secret) == set(by_similarity)
    assert all(by_passage[i] == by_similarity[i] for i in clean)
    assert not any(passage[:400] in by_passage[i] for i in (102, 103)) and by_passage[102] in by_similarity[102]
    assert "hunter2222" not in by_secret[104] and "[secret]" in by_secret[104]
    packed = corpus_pipeline.STAGES[-1][1](spark, df, "")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(by_secret)


def test_odd_rows(spark):
    # Made-up texts and a made-up key.
    prose = " ".join(f"the green house {i} stands by the water" for i in range(40))
    rows = [(1, prose, "en", "s"), (1, prose, "en", "s"), (None, "my token=abcdef123456 and the small light of a house", "en", None), (None, None, None, None)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = corpus_pipeline.materialize(stage(spark, df, ""), "test")
    found = {r.doc_id: r.text for r in df.collect()}
    assert df.count() == 2 and "[secret]" in found[None] and found[1] == prose
    for _, stage in corpus_pipeline.STAGES:
        df = corpus_pipeline.materialize(stage(spark, df.where("false"), ""), "test")
    assert df.count() == 0 and "sequence_id" in df.columns


def test_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).select("doc_id", "sequence_id", "length").collect()
    assert len({r.doc_id for r in rows}) > 100 and all(r.length <= 1024 for r in rows)


def test_passages_of_short_words_are_cut(spark):
    # Made-up texts that share 51 words of under 400 bytes.
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n))
    passage = prose(51)
    rows = [(i, f"{prose(60)} {passage} {prose(60)}", "en", "s", 0) for i in range(2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, df, "").collect()}
    assert cut == {i: text.replace(passage, "") for i, text, *_ in rows}


def test_columns_of_any_name_and_rows_that_share_an_id(spark):
    # Made-up texts and a made-up key; the columns are named like those of the operators.
    prose = lambda k: " ".join(f"the green house {i * k} stands by the water" for i in range(40))
    rows = [(1, prose(3), "en", 5, 0.5, "a", "b", None), (1, prose(7) + " token=abcdef123456", "en", 6, 0.5, "a", "b", None), (2, prose(11), "en", 7, 0.5, "a", "b", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, key int, score double, kept string, spans string, accepted string")
    columns = df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = corpus_pipeline.materialize(stage(spark, df, ""), "test")
        assert df.columns == columns
    found = {(r.doc_id, r.key): r for r in df.collect()}
    assert set(found) == {(1, 5), (1, 6), (2, 7)} and all((r.score, r.kept, r.spans, r.accepted) == (0.5, "a", "b", None) for r in found.values())
    assert found[1, 6].text == prose(7) + " [secret]"
