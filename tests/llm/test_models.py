"""Learned operators: accuracy on held-out made-up rows, and vector search against brute force."""

import random

import numpy as np
import pytest

from lanewatch.llm.quality import OrdinalModel, fit_ordinal, fit_quality, score_quality, select_quality
from lanewatch.llm.secrets import find_candidates, fit_forest, scan_secrets
from lanewatch.llm.toxicity import Lexicon, fit_toxicity, learn_lexicon, score_toxicity
from lanewatch.llm.vector_search import nearest_vectors

WORDS = "the river ran past old stone houses while people walked slowly towards market square under grey morning light".split()


def prose(seed, n=40):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_ordinal_regression_orders_grades_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, 5))
    hidden = features @ np.array([2.0, -1, 0, 0, 1]) + rng.logistic(size=3000)
    grades = np.digitize(hidden, [-2, 0, 2])
    model = fit_ordinal(features[:2000], grades[:2000])
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert np.abs(model.thresholds - [-2, 0, 2]).max() < 0.5
    tails = model.tails(features[2000:])
    assert (np.diff(tails, axis=1) <= 0).all()
    assert np.corrcoef(tails.sum(axis=1), grades[2000:])[0, 1] > 0.7


def test_quality_separates_held_out_texts(spark, documents):
    # Made-up texts: plain prose is good, shouted fragments with signs are not.
    text = lambda i: prose(i) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i).split())
    docs = documents([(i, text(i)) for i in range(300)] + [(None, None), (900, "")])
    ratings = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(250, None), (None, 1)], "doc_id int, quality int")
    model = fit_quality(docs, ratings)
    scores = {r.doc_id: r.tail_probability for r in score_quality(docs, model).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300))
    kept = select_quality(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {i for i in range(300) if i % 2}


def test_quality_without_ratings_keeps_everything(spark, documents):
    docs = documents([(1, "a b"), (2, None)])
    model = fit_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert isinstance(model, OrdinalModel) and select_quality(docs, model).count() == 2


@pytest.mark.parametrize("word, kind", [
    ("blockhead", 1), ("Blockhead!".lower(), 1), ("blokhead", 2), ("blockheead", 2), ("blockhaed", 2), ("blockhesd", 2),
    ("blockhd", 0), ("block", 0), ("zorgling", 3), ("zorg", 3), ("zor", 0), ("", 0)])
def test_lexicon_finds_terms_within_one_edit(word, kind):
    assert Lexicon(["blockhead"], ["zorg"]).kind(word) == kind


def test_toxicity_on_held_out_and_misspelled_texts(spark, documents):
    # Made-up insults in made-up texts.
    insults = ["blockhead", "dunderpate", "numbskull"]
    def text(i):
        body = prose(i).split()
        if i % 3 == 0:
            for k in range(2):
                body.insert(5 * k + 3, insults[(i // 3 + k) % 3])
        return " ".join(body)
    rows = [(i, text(i)) for i in range(300)] + [(1000, "you dunderpat , what a numbskul " + prose(1)), (1001, None)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(1001, None)], "doc_id int, toxic int")
    model = fit_toxicity(documents(rows), labels)
    assert set(model.lexicon.words) == set(insults)
    scores = {r.doc_id: r.score for r in score_toxicity(documents(rows), model).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300))
    assert scores[1000] > scores[1] and scores[1001] < 0.7


def test_misspelled_words_on_a_learned_stem_are_found(spark):
    # Made-up insults: eight endings of one stem, and a word in 30 of 2,500 toxic texts.
    endings = ["", "s", "ish", "ism", "ic", "dom", "ful", "ly"]
    rows = [(f"{prose(i, 8)} blork{endings[i % 8]}" + " zumpkin" * (i < 30), 1) for i in range(2500)]
    rows += [(prose(i, 9), 0) for i in range(2500)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "blork" in lexicon.stems and "zumpkin" in lexicon.words
    assert [lexicon.kind(w) for w in ("blorkish", "blokrish", "blrok", "blokrness", "zumkin", "river")] == [3, 2, 2, 2, 2, 0]


def test_terms_of_a_small_language_are_learned(spark):
    # Made-up insults: every toxic text of the small language has two words on one stem; a few clean ones have one.
    small = lambda i, words: " ".join(f"ñu{(i * k) % 97}" for k in range(1, 20)) + words
    endings = "abcdefghijkl"
    rows = [(prose(i) + " dunderpate", 1) for i in range(280)] + [(prose(i), 0) for i in range(300, 2300)]
    rows += [(small(i, f" grunzo{endings[i % 12]} grunzo{endings[(i + 5) % 12]}"), 1) for i in range(20)]
    rows += [(small(i, f" grunzo{endings[i % 12]}" * (i < 115)), 0) for i in range(100, 300)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grunzo" in lexicon.stems and "dunderpate" in lexicon.words
    assert not any(word.startswith("ñu") for word in lexicon.words + lexicon.stems)


@pytest.mark.parametrize("token, kind", [("you/blockhead", 1), ("blockhead--you", 1), ("a_blokhead", 2), ("x" * 70 + "/blockhead", 1),
                                         ("block-head", 2), ("you/block", 0), ("/", 0)])
def test_words_joined_by_signs_are_looked_up_apart(token, kind):
    assert Lexicon(["blockhead"], []).kind(token) == kind


def test_toxicity_of_empty_tables_and_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    for docs, labels in ((documents([]), none), (documents([(1, "a b"), (2, None)]), none),
                         (documents([(1, "a b")]), spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int"))):
        scores = [r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()]
        assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


def test_secret_scan_removes_false_positives(spark, documents):
    # Made-up credentials and digests.
    rng = random.Random(1)
    digits = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    labelled = [(digits(32), prose(i, 4) + " password=", " next", 1) for i in range(150)] + \
               [(digits(32), prose(i, 4) + " commit ", " next", 0) for i in range(150)] + [(None, None, None, None)]
    forest = fit_forest(spark.createDataFrame(labelled, "candidate string, before string, after string, is_secret int"), WORDS)
    secret, commit = digits(32), digits(32)
    docs = documents([(1, f"it said password={secret} here"), (2, f"see commit {commit} for it"), (3, None), (4, ""),
                      (5, "nothing long here"), (None, f"password={secret}")])
    found = {(r.doc_id, r.candidate): r.is_secret for r in scan_secrets(docs, forest, WORDS).collect()}
    assert found == {(1, secret): True, (2, commit): False, (None, secret): True}
    assert find_candidates(docs).where("doc_id = 1").first().position == 18


def test_secret_scan_without_findings_to_learn_from(spark, documents):
    labelled = "candidate string, before string, after string, is_secret int"
    docs = documents([(1, "password=made-up"), (2, "http://host:80/a@b, a bearer of news, basic income"), (3, None)])
    for findings in ([], [("made-up", "password=", "", 1)]):
        forest = fit_forest(spark.createDataFrame(findings, labelled), [])
        assert forest is None
        assert [tuple(r) for r in scan_secrets(docs, forest, []).collect()] == [(1, 10, "made-up", None, True)]
        assert scan_secrets(documents([]), forest, []).count() == 0


def test_every_occurrence_of_a_candidate_has_its_own_context(spark, documents):
    # A made-up credential, first in a harmless place.
    key = "9f86d081884c7d659a2f"
    text = f"é🙂 commit {key} and token = \"{key}\" {key}. " * 150
    found = sorted((r.position, r.before, r.after) for r in find_candidates(documents([(1, text)])).collect())
    places = [i for i in range(len(text)) if text.startswith(key, i)]
    assert found == [(i + 1, text[max(0, i - 40):i], text[i + 20:i + 60]) for i in places]


@pytest.mark.parametrize("text, value", [
    # Made-up passwords.
    ("password=hunter2! and", "hunter2!"), ("my password: tr&ub4dor.", "tr&ub4dor"), ("'secret' => 'a b c'", "a b c"),
    ('{"passphrase": "correct horse battery staple"}', "correct horse battery staple"), ("DB_PASSWORD=abcdefgh", "abcdefgh"),
    ("mysql_root2_password=xyzzy", "xyzzy"), ("SECRET_KEY = 'é!x'", "é!x"), ('token="open', "open"),
    ("see postgres://admin:hunter2pw@db.example/main", "hunter2pw"), ("Authorization: Basic dXNlcjp4", "dXNlcjp4"),
    ('"authorization": "Bearer abcdef"', "abcdef"), ("with bearer ab12.cd", "ab12.cd")])
def test_any_value_assigned_to_a_secret_name_is_proposed(spark, documents, text, value):
    found = {r.candidate: r.position for r in find_candidates(documents([(1, text)])).collect()}
    assert found.get(value) == text.index(value) + 1


def test_nearest_vectors_reach_high_recall_and_exact_scores(spark, scratch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [None] + [1.0] * 15, "x"),
             (5060, [float("nan")] * 16, "x"), (None, [1.0] * 16, "x"), (5080, [1.0], "x"), rows[20]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, leaf string")
    found = {}
    for r in nearest_vectors(table, scratch, k=10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        assert [n for n, _, _ in sorted(near)] == list(range(1, 11))
        assert all(abs(score - scores[v]) < 1e-9 for _, v, score in near)
        hits += len(set(best) & {v for _, v, _ in near})
    assert hits / (10 * len(found)) >= 0.9


def test_few_or_no_vectors(spark, scratch):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id int, embedding array<float>")
    assert [(r["rank"], r.vec_id) for r in nearest_vectors(table, scratch).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_vectors(table.limit(0), scratch).count() == 0
