"""How far the word use of text sources lies apart, pair by pair and term by term.

Terms are counted where the texts lie, so only sums per source travel. What a source uses becomes
sorted arrays of term numbers and counts, cut into blocks of bounded size. Each unordered pair of
sources is one task per block: the two arrays are merged by searching the shorter one's terms in
the longer one, which prices terms of both, of one and of neither. A source is compared with its
whole language in the same way, and there the terms that it prefers are listed."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import written

UNIT = 10 ** 9  # probabilities are whole numbers of this part
TERMS_PER_BLOCK = 1 << 12
HELD_TERMS = 500_000  # distinct terms that a counting task holds before it hands them on
_PIECE = 1 << 20
_WHOLE = ""  # stands for a language as a whole among its sources, which all get a prefix

# Terms consist of ASCII letters, in lower case, and all bytes of other characters.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32
                    for b in range(256))


def text_terms(text: str | None):
    """The terms of a text in order, as one list for about each megabyte of it."""
    data = (text or "").encode().translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(batches):
    """Occurrences and documents of each term per language and source, summed within the task.
    The empty term stands for the source itself, which may have no terms at all."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted():
        for (lang, source), found in uses.items():
            yield pd.DataFrame({
                "lang": lang, "source": source, "term": ["", *(t.decode() for t in found)],
                "uses": [0, *found.values()], "docs": [0, *map(docs[lang, source].get, found)]})
        uses.clear()
        docs.clear()

    for frame in batches:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            total, own = uses[lang, source], set()
            for terms in text_terms(text):
                total.update(terms)
                own.update(terms)
            docs[lang, source].update(own)
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from counted()
    yield from counted()


def prices(uses: np.ndarray, total: int, terms: int, prior: int) -> np.ndarray:
    """1 + floor(UNIT * (uses + prior) / (total + prior * terms)), by long division in steps of
    three digits: exact in 64 bits for totals up to 9e15."""
    whole = total + prior * terms
    result, rest = np.divmod(uses.astype(np.int64) + prior, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the numbers that both sorted arrays hold. Each search
    starts from where the one before ended, so the longer array is crossed in leaps."""
    if len(a) > len(b):
        return _shared(b, a)[::-1]
    at = np.searchsorted(b, a)
    hit = np.flatnonzero(b[np.minimum(at, len(b) - 1)] == a) if len(b) else at[:0]
    return hit, at[hit]


def _compare(prior: int, top: int):
    """The merge of two sources' arrays in one block: the sum of their price differences, or,
    against the whole language, the ``top`` terms that the source uses more."""
    none = np.zeros(0, dtype=np.int64)

    def compare(batches):
        for frame in batches:
            out = []
            for row in frame.itertuples(index=False):
                ids, other_ids = (none if x is None else x for x in (row.ids, row.other_ids))
                mine = prices(none if row.uses is None else row.uses, row.total, row.terms, prior)
                others = prices(none if row.other_uses is None else row.other_uses,
                                row.other_total, row.terms, prior)
                at, other_at = _shared(ids, other_ids)
                gap = mine[at] - others[other_at]
                if row.other == _WHOLE:
                    best = np.lexsort((ids[at], -gap))[:top]
                    out += [(row.lang, row.party, row.other, row.block, int(ids[at[i]]),
                             int(gap[i])) for i in best if gap[i] > 0]
                    continue
                absent = np.zeros(1, dtype=np.int64)
                my_none, other_none = (int(prices(absent, total, row.terms, prior)[0])
                                       for total in (row.total, row.other_total))
                neither = row.block_terms - len(ids) - len(other_ids) + len(at)
                value = (np.abs(gap).sum() + neither * abs(my_none - other_none)
                         + np.abs(np.delete(mine, at) - other_none).sum()
                         + np.abs(np.delete(others, other_at) - my_none).sum())
                out.append((row.lang, row.party, row.other, row.block, None, int(value)))
            frame = pd.DataFrame(out, columns=["lang", "party", "other", "block", "id", "value"])
            yield frame.astype({"id": "Int64"})

    return compare


def audit_sources(docs: DataFrame, least_docs: int = 30, prior: int = 5,
                  top: int = 50) -> DataFrame:
    """Differences in word use between the sources of each language, as whole parts of ``UNIT``.

    Reads ``text``, ``lang`` and ``source``; null counts as ''. Terms are runs of letters (A-Z in
    lower case) and other characters beyond ASCII; a language keeps those in at least
    ``least_docs`` of its documents. A term's price in a source is its smoothed share there.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, larger values
    first, then by item). Part 'pair' has a row for every other source of the language: the sum of
    all price differences. Part 'term' has the ``top`` terms that the source uses more than its
    language does. Repeated rows count as often as they occur; no rows give no result."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt by term, the counts of all sources meet, and rare terms go before anything is written.
    by_term = Window.partitionBy("lang", "term")
    uses = written(
        texts.mapInPandas(_count_terms, "lang string, source string, term string, uses long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
        .withColumn("docs", F.sum("docs").over(by_term))
        .where((F.col("term") == "") | (F.col("docs") >= least_docs))
        .select("lang", F.concat(F.lit("="), "source").alias("party"), "term", "uses"), "source-terms")

    # Terms get numbers by block. Blocks are dealt by hash, so all have about the same size.
    kept = uses.where("term != ''").groupBy("lang", "term").agg(F.sum("uses").alias("uses"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    blocks = F.floor(F.col("terms") / TERMS_PER_BLOCK) + 1
    in_block = Window.partitionBy("lang", "block")
    terms = written(
        kept.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks))
        .repartition("lang", "block")
        .withColumn("id", F.row_number().over(in_block.orderBy("term")))
        .select("lang", "term", "block", "id", "uses", "terms"), "kept-terms")

    counts = (uses.join(terms.select("lang", "term", "block", "id"), ["lang", "term"])
              .select("lang", "party", "block", "id", "uses")
              .unionByName(terms.select("lang", F.lit(_WHOLE).alias("party"), "block", "id", "uses")))
    arrays = written(
        counts.groupBy("lang", "party", "block")
        .agg(F.sort_array(F.collect_list(F.struct("id", "uses"))).alias("found"),
             F.sum("uses").alias("total"))
        .select("lang", "party", "block", "total", F.col("found.id").alias("ids"),
                F.col("found.uses").alias("uses")), "source-arrays")

    totals = arrays.groupBy("lang", "party").agg(F.sum("total").alias("total"))
    parties = written(
        uses.where("term = ''").select("lang", "party")
        .unionByName(uses.select("lang").distinct().withColumn("party", F.lit(_WHOLE)))
        .join(totals, ["lang", "party"], "left").fillna(0, ["total"]), "source-totals")
    others = parties.select("lang", F.col("party").alias("other"), F.col("total").alias("other_total"))
    pairs = parties.join(others, "lang").where("other < party")

    per_block = terms.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("block_terms"),
                                                   F.first("terms").alias("terms"))
    tasks = (pairs.join(per_block, "lang")
             .join(arrays.drop("total"), ["lang", "party", "block"], "left")
             .join(arrays.select("lang", "block", F.col("party").alias("other"),
                                 F.col("ids").alias("other_ids"), F.col("uses").alias("other_uses")),
                   ["lang", "other", "block"], "left"))
    found = written(tasks.mapInPandas(
        _compare(prior, top),
        "lang string, party string, other string, block long, id long, value long"), "source-gaps")

    gaps = found.where("id is null").groupBy("lang", "party", "other").agg(F.sum("value").alias("value"))
    gaps = (pairs.where(F.col("other") != _WHOLE).join(gaps, ["lang", "party", "other"], "left")
            .fillna(0, ["value"]))
    name = F.expr("substring(party, 2)")
    other = F.expr("substring(other, 2)")
    both_ways = F.explode(F.array(F.struct(name.alias("source"), other.alias("item")),
                                  F.struct(other.alias("source"), name.alias("item"))))
    pair_rows = (gaps.select("lang", "value", both_ways.alias("way"))
                 .select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value"))
    term_rows = (found.where("id is not null").join(terms.drop("uses"), ["lang", "block", "id"])
                 .select("lang", name.alias("source"), F.lit("term").alias("part"),
                         F.col("term").alias("item"), "value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pair_rows, term_rows)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
