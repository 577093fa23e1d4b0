"""Toxicity of texts from the clauses that match a weighted grammar of patterns.

Every word is an offence, a threat, a target, a negation, a reporting verb or none of these. Small
finite-state transducers rewrite the words' classes in turn: one marks what is denied, one what is
reported, one what is aimed at somebody. Composed, they are a single machine that reads a clause
once. So 'you are an idiot' weighs differently from 'nobody is an idiot' or 'she said idiot'. How
much each pattern weighs is learned from labelled texts, as are further offensive word stems."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written

# Word classes; the last three are written by the transducers.
OTHER, OFFENCE, THREAT, TARGET, NEGATION, REPORT, DENIED, REPORTED, AIMED = range(9)
PATTERNS = (OFFENCE, THREAT, DENIED, REPORTED, AIMED)

# Words that are offensive, threatening and so on in English, German, French and Spanish.
WORDS = {
    OFFENCE: "idiot idiots moron morons stupid imbecile scumbag bastard asshole dumbass "
             "dummkopf arschloch vollidiot trottel connard crétin abruti salaud imbécil estúpido "
             "gilipollas pendejo",
    THREAT: "kill murder strangle stab shoot umbringen erschießen töten erwürgen assassiner "
            "étrangler poignarder matar matarte estrangular apuñalar",
    TARGET: "you your yours yourself du dich dir dein deine ihr euch vous votre vos toi tú ti "
            "usted ustedes vosotros",
    NEGATION: "not no never nobody none without isn't aren't don't nicht kein keine nie niemand "
              "pas jamais aucun sans nunca nadie ningún sin",
    REPORT: "said says wrote writes claimed called quoted sagte schrieb behauptete nannte zitierte "
            "disait écrit affirmait dijo escribió afirmó llamó",
}
BASE_STRENGTH = 3.0  # log odds of a listed offence or threat, where the labelled texts say nothing
NEGATION_SCOPE = 3  # words after a negation that it denies
# Log odds per unit of strength by pattern, and those of a text without any; for want of labels.
BASE_WEIGHTS, BASE_BIAS = (1.0, 1.5, 0.2, 0.5, 1.5), -2.5

STEM_LENGTHS = range(3, 9)
LEAST_TEXTS = 5  # toxic texts that must share a stem
LEAST_EVIDENCE = 25.0  # least log-likelihood ratio statistic (G squared) of a stem
_CLAUSE = re.compile(r"[^.!?;\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def _transducer(states: int, step) -> dict:
    """A machine over word classes: (state, class read) to (next state, class written)."""
    return {(s, c): step(s, c) for s in range(states) for c in range(AIMED + 1)}


def _compose(first: dict, second: dict) -> dict:
    """One machine that writes what ``second`` makes of the output of ``first``."""
    both = {}
    for (s, read), (next_s, passed) in first.items():
        for (t, taken), (next_t, out) in second.items():
            if taken == passed:
                both[(s, t), read] = ((next_s, next_t), out)
    return both


def _deny(left: int, c: int) -> tuple[int, int]:
    if c == NEGATION:
        return NEGATION_SCOPE, OTHER
    return max(left - 1, 0), DENIED if left and c in (OFFENCE, THREAT) else c


def _report(reported: int, c: int) -> tuple[int, int]:
    if c == REPORT:
        return 1, OTHER
    return reported, REPORTED if reported and c in (OFFENCE, THREAT) else c


def _aim(seen: int, c: int) -> tuple[int, int]:
    """``seen`` is 1 after a target, 2 after an offence and 3 after both, in either order."""
    if c == TARGET:
        return seen | 1, AIMED if seen == 2 else OTHER
    if c in (OFFENCE, THREAT):
        return seen | 2, AIMED if seen & 1 else c
    return seen, c


GRAMMAR = _compose(_compose(_transducer(NEGATION_SCOPE + 1, _deny), _transducer(2, _report)),
                   _transducer(4, _aim))
_START = ((0, 0), 0)


def word_stems(text: str | None) -> set[str]:
    """The distinct beginnings of a text's words."""
    words = {word for clause in _CLAUSE.finditer(text or "")
             for word in _WORD.findall(clause[0].lower())}
    return {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n}


class Lexicon(dict):
    """Class and strength of each word, looked up once: listed words, then learned stems."""

    MOST = 1_000_000  # words remembered before it starts afresh

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems
        self.listed = {word: kind for kind, words in WORDS.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) >= self.MOST:
            self.clear()
        kind = self.listed.get(word, OTHER)
        strength = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS), default=0.0)
        if strength and kind == OTHER:
            kind = OFFENCE
        elif kind in (OFFENCE, THREAT):
            strength = max(strength, BASE_STRENGTH)
        self[word] = kind, strength
        return self[word]


def match_clauses(text: str | None, lexicon: Lexicon) -> list[float]:
    """The strongest match of each of ``PATTERNS`` in any clause of a text, 0 where none is."""
    found = [0.0] * len(PATTERNS)
    for clause in _CLAUSE.finditer(text or ""):
        words = [lexicon[word] for word in _WORD.findall(clause[0].lower())]
        if not any(kind in (OFFENCE, THREAT) for kind, _ in words):
            continue
        state, strongest = _START, 0.0
        for kind, strength in words:
            state, out = GRAMMAR[state, kind]
            strongest = max(strongest, strength) if out in (OFFENCE, THREAT, AIMED) else strongest
            if out in PATTERNS:
                at = PATTERNS.index(out)
                found[at] = max(found[at], strongest if out == AIMED else strength)
    return found


@dataclass
class ToxicityModel:
    """Strengths of learned stems, and the weight of each pattern."""

    stems: dict[str, float]
    weights: tuple[float, ...] = BASE_WEIGHTS
    bias: float = BASE_BIAS


def learn_stems(examples: DataFrame) -> dict[str, float]:
    """Word stems that toxic texts hold far more often than clean ones, with their log odds.

    Only stems that several toxic texts share are counted in the clean ones. A longer stem is
    kept if it says clearly more than a shorter one that it starts with."""
    spark = examples.sparkSession

    def stems(batches):
        for frame in batches:
            yield pd.DataFrame({"stem": [s for text in frame["text"] for s in word_stems(text)]})

    sizes = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not sizes["toxic"] or sizes["toxic"] == sizes["n"]:
        return {}
    shared = {row["stem"]: row["count"] for row in (
        examples.where("toxic = 1").select("text").mapInPandas(stems, "stem string")
        .groupBy("stem").count().where(F.col("count") >= LEAST_TEXTS)).toLocalIterator()}
    wanted = spark.sparkContext.broadcast(frozenset(shared))

    def clean_stems(batches):
        for frame in batches:
            yield pd.DataFrame({"stem": [s for text in frame["text"]
                                         for s in word_stems(text) & wanted.value]})

    clean = {row["stem"]: row["count"] for row in (
        examples.where("toxic = 0").select("text").mapInPandas(clean_stems, "stem string")
        .groupBy("stem").count()).toLocalIterator()}

    share = sizes["toxic"] / sizes["n"]
    kept: dict[str, float] = {}
    for stem in sorted(shared, key=lambda s: (len(s), s)):
        bad, good = shared[stem], clean.get(stem, 0)
        evidence = 2 * (bad * np.log(bad / ((bad + good) * share))
                        + (good * np.log(good / ((bad + good) * (1 - share))) if good else 0))
        odds = (bad + share) / (good + 1 - share)
        strength = float(np.log(odds) - np.log(share / (1 - share)))
        shorter = max((kept.get(stem[:n], 0.0) for n in range(3, len(stem))), default=0.0)
        if odds > 1 and evidence > LEAST_EVIDENCE and strength > shorter + 0.5:
            kept[stem] = strength
    return kept


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows with ``text`` and ``toxic`` (0 or 1): first stems, then pattern weights.

    Without toxic or without clean rows, the grammar's own word lists and weights hold. Callers
    bound the number of rows; ``sample_labels`` does so."""
    examples = labelled.where("toxic in (0, 1)").select("text", "toxic")
    stems = learn_stems(examples)
    if not stems:
        return ToxicityModel({})
    features = written(examples.select(
        array_to_vector(_clause_matches(stems)(F.col("text"))).alias("features"),
        F.col("toxic").cast("double").alias("label")), "toxic-patterns")
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(features)
    return ToxicityModel(stems, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def sample_labels(labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """About ``max_rows`` of the rows, or all if there are fewer, chosen by a hash of ``doc_id``."""
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def _clause_matches(stems: dict[str, float]):
    @F.pandas_udf("array<double>")
    def matches(texts: pd.Series) -> pd.Series:
        lexicon = Lexicon(stems)
        return pd.Series([match_clauses(text, lexicon) for text in texts])

    return matches


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` but the text, with ``score``, the probability that it is toxic.

    Only ``text`` is judged. Null, empty and harmless texts get the score of a text without any
    match. Repeated rows give repeated results."""
    found = docs.withColumn("score", _clause_matches(model.stems)(F.col("text")))
    log_odds = sum((F.col("score")[i] * w for i, w in enumerate(model.weights)), F.lit(model.bias))
    return found.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("text")
