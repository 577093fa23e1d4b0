"""Source divergence against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import source_divergence
from shoplens.llm.source_divergence import audit_sources, prices

SCHEMA = "doc_id long, text string, lang string, source string, uses string, block string"


def expected(rows, least, top):
    """All pairs of sources and all kept terms, by Python's unbounded integers."""
    uses, docs, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang in {lang for lang, _ in uses}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        counts = {source: c for (own, source), c in uses.items() if own == lang}

        def priced(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = priced(sum(counts.values(), Counter()))
        shares = {source: priced(c) for source, c in counts.items()}
        for source, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode())
                     for other, q in shares.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept
                     if counts[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank)
                          for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Five sources that prefer different words, and odd texts."""
    rng = random.Random(3)
    words = ["Straße", "été", "the", "The", "of", "日本", "x", "İ", *[f"w{c}" for c in "abcdefghijkl"]]
    found = [(" ".join(rng.choices(words, weights=range(s + 1, s + 21), k=rng.randrange(80))),
              rng.choice(["en", "de", None]), f"s{s}") for s in range(5) for _ in range(30)]
    found += [(None, "en", None), ("", "fr", "only"), ("12 + 3", "en", "no words"),
              ("the\x7fof\x00the", "en", ""), ("longword" * 2000, "de", "s1"), *found[:5]]
    return found


@pytest.mark.parametrize("least, block", [(3, 1 << 12), (3, 4), (1000, 4)])
def test_divergence_equals_plain_counting(spark, rows, monkeypatch, least, block):
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", block)
    docs = spark.createDataFrame([(i, *r, "clash", "clash") for i, r in enumerate(rows)], SCHEMA)
    got = [tuple(r) for r in audit_sources(docs, least_docs=least, top=6).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, least, 6)


def test_no_documents_give_no_differences(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms_of_a_long_text_survive_its_pieces(monkeypatch):
    monkeypatch.setattr(source_divergence, "_PIECE", 10)
    text = "Some wörds, of-different LENGTH and averyveryverylongone at the end"
    got = [t.decode() for terms in source_divergence.text_terms(text) for t in terms]
    assert got == re.findall("[a-zö]+", text.lower())


def test_prices_are_exact_for_large_counts():
    uses = np.array([0, 1, 10 ** 14, 3 * 10 ** 15])
    whole = 4 * 10 ** 15 + 5 * 10 ** 6
    assert prices(uses, 4 * 10 ** 15, 10 ** 6, 5).tolist() == [
        1 + 10 ** 9 * (int(n) + 5) // whole for n in uses]
