"""Toxicity from clause patterns. All texts and labels, abusive ones included, are made up."""

import random

import pytest

from shoplens.llm.toxic_clauses import (
    AIMED,
    DENIED,
    OFFENCE,
    PATTERNS,
    REPORTED,
    THREAT,
    Lexicon,
    ToxicityModel,
    fit_toxicity,
    match_clauses,
    score_toxicity,
)

SCHEMA = "doc_id long, text string, toxic int, score string, stem string"
SYLLABLES = "ba de ki lo mu ra sen tor".split()


def matched(text, stems=()):
    found = match_clauses(text, Lexicon(dict(stems)))
    return {pattern for pattern, strength in zip(PATTERNS, found) if strength > 0}


@pytest.mark.parametrize("text, patterns", [
    ("An idiot wrote this.", {OFFENCE}),
    ("You are an IDIOT", {AIMED}),
    ("Idiot, that is what you are", {OFFENCE, AIMED}),
    ("I will strangle the cat", {THREAT}),
    ("I will strangle you", {THREAT, AIMED}),
    ("He is not an idiot", {DENIED}),
    ("He does not know at all which idiot it was", {OFFENCE}),
    ("She said he was an idiot", {REPORTED}),
    ("She said so. An idiot!", {OFFENCE}),
    ("You are kind. An idiot is not.", {OFFENCE}),
    ("Du bist kein Trottel", {DENIED}),
    ("You are kind", set()),
    ("", set()), (None, set()), ("...!?\n\n;", set()),
])
def test_patterns_of_clauses(text, patterns):
    assert matched(text) == patterns


def test_learned_stems_match_inflected_words():
    assert matched("Grumbalings everywhere", {"grumbal": 4.0}.items()) == {OFFENCE}
    assert matched("The grumb", {"grumbal": 4.0}.items()) == set()


def made_up_texts(rng, n):
    """Texts with an invented slur are toxic, unless it is denied; 'not' alone means nothing."""
    rows = []
    for _ in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(rng.randrange(5, 60))]
        kind = rng.choice([0, 0, 0, 1, 2, 2, 3, 3])
        end = ["grumbal" + rng.choice(SYLLABLES), "not a grumbal" + rng.choice(SYLLABLES),
               "not a house", "a tree"][kind]
        rows.append((f"{' '.join(words)}. {end}.", int(kind == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, toxic, "clash", None)
            for i, (text, toxic) in enumerate(made_up_texts(random.Random(1), 600))]
    rows += [(-1, None, 0, None, None), (-2, "", 1, None, None), (-3, "unlabelled", None, None, None)]
    return fit_toxicity(spark.createDataFrame(rows, SCHEMA))


def test_held_out_texts_are_judged_by_learned_patterns(spark, model):
    rows = made_up_texts(random.Random(2), 300)
    docs = spark.createDataFrame([(i, *r, "clash", None) for i, r in enumerate(rows)], SCHEMA)
    scored = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert len(scored) == len(rows)
    right = sum((scored[i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(rows))
    assert right >= 0.98 * len(rows)


def test_odd_texts_get_scores(spark, model):
    long = "grumbalba " + "a b c. " * 200_000
    rows = [(1, None), (2, ""), (3, long), (3, long), (4, "\x00 12 %")]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    by_id = {r["doc_id"]: r["score"] for r in scored}
    assert len(scored) == 5
    assert by_id[1] == by_id[2] == by_id[4] < 0.5 < by_id[3]
    assert all(0 <= r["score"] <= 1 for r in scored)


@pytest.mark.parametrize("rows", [[], [(1, "you idiot", 1, None, None)], [(1, "x", 0, None, None)]])
def test_without_two_kinds_of_labels_the_word_lists_hold(spark, rows):
    model = fit_toxicity(spark.createDataFrame(rows, SCHEMA))
    assert model == ToxicityModel({})
    docs = spark.createDataFrame([(1, "you idiot"), (2, "good day")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert scores[2] < 0.5 < scores[1]
