"""Language identification on held-out texts and odd ones."""

import random

import numpy as np
import pytest

from tillsight.llm import language, queries


def test_held_out_accuracy(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, sf001).collect()
    assert len(rows) == len(langs)
    held = [r for r in rows if r.held_out and langs[r.doc_id]]
    assert len(held) > 150
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.98 * len(held)
    # Few clean texts may be rejected.
    assert sum(r.accepted for r in rows) >= 0.99 * len(rows)


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up training texts.
    rows = [("the cat and the dog %d" % i, "en") for i in range(30)] + [("le chat et le chien %d" % i, "fr") for i in range(30)]
    return spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string")


def test_odd_texts(spark, labelled):
    model = language.fit_languages(labelled, clusters=2)
    texts = [(None, 1), ("", 2), ("123 !?", 3), ("the dog", 4), ("le chien et le chat", 5), ("жжж щщщ", 6), ("the dog", 4)]
    df = spark.createDataFrame([(t, i, 0.5) for t, i in texts], "text string, id int, score double")
    found = [(r.id, r.lang_pred, r.accepted) for r in language.identify_languages(df, model).orderBy("id").collect()]
    assert found[:3] == [(1, "und", False), (2, "und", False), (3, "und", False)]
    assert found[3:6] == [(4, "en", True), (4, "en", True), (5, "fr", True)] and found[6][2] is False
    assert language.identify_languages(df.where("false"), model).count() == 0


def test_without_training_texts(spark, labelled):
    model = language.fit_languages(labelled.where("false"))
    df = spark.createDataFrame([("the dog", 1), ("12 !", 2), (None, 3)], "text string, id int")
    found = [(r.id, r.lang_pred, r.score, r.accepted) for r in language.identify_languages(df, model).orderBy("id").collect()]
    assert found == [(1, "und", 0.0, True), (2, "und", 0.0, False), (3, "und", 0.0, False)]


def test_frequent_text_leaves_room_for_others(spark, labelled):
    # Made up: one text fills nearly all rows of its language.
    copies = spark.range(3000).selectExpr("'guten tag' as text", "'de' as lang")
    others = spark.createDataFrame([(f"der hund und die katze {w}", "de") for w in "haus baum wald see berg".split()], "text string, lang string")
    model = language.fit_languages(labelled.unionByName(copies).unionByName(others), per_language=6)
    df = spark.createDataFrame([("die katze und der hund",), ("guten tag",)], "text string")
    assert [r.lang_pred for r in language.identify_languages(df, model).collect()] == ["de", "de"]
    assert set(model.languages) == {"de", "en", "fr"}


def test_unlearned_languages_and_random_letters(spark, sf001):
    rng = random.Random(8)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_languages(documents)
    # Sentences and random letters made up for the test.
    strange = [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby zobaczyć zachód słońca i porozmawiać o wakacjach.",
        "Dün akşam arkadaşlarımla birlikte nehir kenarına gittik ve güneşin batışını izledik, sonra eve döndük.",
        "Eilen illalla menimme ystävien kanssa joen rannalle katsomaan auringonlaskua ja puhumaan lomasta.",
        "Вчера вечером мы пошли с друзьями на берег реки, чтобы посмотреть закат и поговорить об отпуске.",
        "Χθες το βράδυ πήγαμε με φίλους στο ποτάμι για να δούμε το ηλιοβασίλεμα και να μιλήσουμε.",
        "昨天晚上我们和朋友一起去河边看日落,聊了聊假期的计划,然后走路回家吃晚饭。",
        " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(60)),
    ]
    found = language.identify_languages(spark.createDataFrame([(t,) for t in strange], "text string"), model).collect()
    assert [r.text for r in found if r.accepted] == []
    # Short openings of learned texts still pass.
    short = language.identify_languages(documents.where("n_chars > 100").selectExpr("substring(text, 1, 30) as text"), model)
    accepted, n = short.selectExpr("count_if(accepted)", "count(*)").first()
    assert accepted >= 0.97 * n


def test_equals_plain_nearest_centroids(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").where("n_chars < 2000")
    model = language.fit_languages(documents)

    def plain(text):
        """The language of the nearest centroid, from n-grams counted one by one."""
        signs = [(byte if len(c.encode()) > 1 else ord(c.lower())) if c.isalpha() else None for c in text for byte in c.encode()]
        counts = np.zeros(language.N_FEATURES)
        for size in language.GRAMS:
            for at in range(len(signs) - size + 1):
                gram = signs[at : at + size]
                if gram[0] is not None or gram[-1] is not None:
                    code = size
                    for sign, factor in zip(gram, language._FACTORS.tolist()):
                        code = (code ^ (32 if sign is None else sign)) * factor % (1 << 32)
                        code ^= code >> 15
                    counts[code % language.N_FEATURES] += 1
        vector = np.sqrt(counts) * model.weights
        cosines = model.centroids @ vector / max(np.linalg.norm(vector), 1e-12)
        return model.languages[int(cosines.argmax())], cosines.max()

    rows = language.identify_languages(documents, model).collect()
    assert len(rows) > 50
    for row in rows:
        if row.lang_pred != language.UNKNOWN:
            name, cosine = plain(row.text)
            assert row.lang_pred == name and row.score == pytest.approx(cosine, abs=1e-9)
