"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, names and units of a text are replaced by typed placeholders. Windows of the resulting
template are hashed and joined with those of the benchmark items. For each pair that meets, the
texts are then aligned, and the values behind the placeholders must map one to one: a question
with every 3 turned into 5 and every Alice into Carol matches, a chance likeness does not. A value
that breaks the mapping ends the match there, not the whole of it. The operator between two numbers
belongs to the template, so a sum of other numbers is found by its sequence of operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.llm.tokens import PUNCTUATION, mix, shingle_hashes, span_hashes, word_spans

UNITS = ("g kg mg lb lbs oz mm cm m km inch inches ft feet yard yards mile miles ml l liter liters "
         "litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years cent cents dollar dollars euro euros pound pounds "
         "percent degree degrees").split()
LITERAL, NUMBER, NAME, UNIT = range(4)
WINDOW = 8
TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_OPERATOR = np.zeros(256, dtype=bool)
_OPERATOR[list(b"+-*/^=<>")] = True
_FIRST_OPERATOR = np.uint64(256)  # template values of numbers after an operator start here
_VERBATIM = np.uint64(1 << 63)  # set in the hashes of windows that only equal words share


def _hash_all(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return span_hashes(data, *word_spans(data, PUNCTUATION))


_UNIT_HASHES = np.sort(_hash_all(UNITS))


def template(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: the template's hash (one value for all names, say), the token's own hash and
    its kind. Tokens are runs of letters and digits; a capitalised one counts as a name, and a
    unit only directly after a number. Numbers have one template value, or one for each operator
    that stands between them and a number before."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends = word_spans(data, PUNCTUATION)
    own = span_hashes(data, starts, ends)
    first = data[starts]
    second = data[np.minimum(starts + 1, max(len(data) - 1, 0))] if len(data) else first
    kinds = np.zeros(len(own), dtype=np.int8)
    kinds[(first >= 48) & (first <= 57)] = NUMBER
    kinds[((first >= 65) & (first <= 90))
          | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))] = NAME
    after_number = np.flatnonzero(kinds[:-1] == NUMBER) + 1
    place = np.minimum(np.searchsorted(_UNIT_HASHES, own[after_number]), len(_UNIT_HASHES) - 1)
    kinds[after_number[_UNIT_HASHES[place] == own[after_number]]] = UNIT
    tokens = np.where(kinds == LITERAL, own, kinds.astype(np.uint64))
    second_number = np.flatnonzero((kinds[:-1] == NUMBER) & (kinds[1:] == NUMBER)) + 1
    gap = ends[second_number - 1]
    sign = data[gap + (data[gap] == 32)]
    known = _OPERATOR[sign]
    tokens[second_number[known]] = _FIRST_OPERATOR + sign[known]
    return tokens, own, kinds


def _telling(tokens: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Which tokens set a template apart: words, and operators other than the one before."""
    signed = (kinds == NUMBER) & (tokens >= _FIRST_OPERATOR)
    signed[1:] &= tokens[1:] != tokens[:-1]
    return (kinds == LITERAL) | signed


def template_windows(tokens: np.ndarray, own: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """One hash per window. Windows of mostly placeholders are alike in too many texts, so they are
    hashed by their own words; these hashes are larger than all others. A text shorter than a
    window has one such hash for all its words."""
    if len(tokens) < WINDOW:
        return shingle_hashes(own, WINDOW) | _VERBATIM
    hashes = shingle_hashes(tokens, WINDOW) & ~_VERBATIM
    telling = np.concatenate([[0], np.cumsum(_telling(tokens, kinds))])
    vague = np.flatnonzero(telling[WINDOW:] - telling[:-WINDOW] < WINDOW // 2)
    words = np.zeros(len(vague), dtype=np.uint64)
    for k in range(WINDOW):
        words = mix(words + own[vague + k])
    hashes[vague] = words | _VERBATIM
    return hashes


def _runs(same: np.ndarray, least_run: int) -> list[tuple[int, int]]:
    """Start and end of each run of true values that is long enough."""
    edges = np.diff(np.concatenate([[0], same, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = ends - starts >= least_run
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def _mapped_run(start: int, end: int, slots: list[tuple[int, int, int]], least_run: int) -> int:
    """Length of the longest part of ``[start, end)`` whose values map one to one; 0 if none
    reaches ``least_run``. ``slots`` has the position and both values of each placeholder.

    With few placeholders in a part, any values map one to one. So the other placeholders of the
    stretch are asked too: a part does not count if more of them contradict its mapping than
    there are placeholders that follow it."""
    parts, first, ahead, back = [], start, {}, {}
    for at, value, other in slots:
        after = first
        for seen, key, partner in ((ahead, value, other), (back, other, value)):
            place, known = seen.get(key, (-1, partner))
            if known != partner:
                after = max(after, place + 1)
            seen[key] = (at, partner)
        if after > first:
            parts.append((at - first, first, at))
            first = after
    parts.append((end - first, first, end))
    times = Counter((value, other) for _, value, other in slots)
    for length, low, high in sorted(parts, reverse=True):
        if length < least_run:
            break
        held = {(value, other) for at, value, other in slots if low <= at < high}
        values, others = {pair[0] for pair in held}, {pair[1] for pair in held}
        against = sum(n for pair, n in times.items()
                      if pair not in held and (pair[0] in values or pair[1] in others))
        if against <= sum(times[pair] for pair in held):
            return length
    return 0


def matched_tokens(text: str, item: str, least_run: int) -> int:
    """Length of the longest aligned stretch that is equal word for word, or whose templates agree
    and whose placeholder values map one to one; 0 if none reaches ``least_run``, or the whole item
    where that is shorter. An item shorter than a window must be the whole text."""
    (doc, doc_own, doc_kinds), (question, own, kinds) = template(text), template(item)
    if min(len(doc), len(question)) < WINDOW:
        return len(question) if np.array_equal(doc_own, own) else 0
    least_run = min(least_run, len(question))
    left = template_windows(doc, doc_own, doc_kinds)
    right = template_windows(question, own, kinds)
    order = np.argsort(right, kind="stable")
    low, high = (np.searchsorted(right[order], left, side=s) for s in ("left", "right"))
    offsets = {}  # whether the templates, and not only the words, meet there
    for i in np.flatnonzero(high > low).tolist():
        for k in order[low[i]:high[i]].tolist():
            offsets[i - k] = offsets.get(i - k, False) or bool(left[i] < _VERBATIM)
    best = 0
    for offset, alike in offsets.items():
        a, b = max(0, offset), min(len(doc), offset + len(question))
        here, there = slice(a, b), slice(a - offset, b - offset)
        for start, end in _runs(doc_own[here] == own[there], max(best + 1, least_run)):
            best = max(best, end - start)
        if not alike:
            continue
        for start, end in _runs(doc[here] == question[there], max(best + 1, least_run)):
            slots = np.flatnonzero(kinds[there][start:end] != LITERAL) + start
            values = zip(slots.tolist(), doc_own[here][slots].tolist(), own[there][slots].tolist())
            best = max(best, _mapped_run(start, end, list(values), max(best + 1, least_run)))
    return best


def _selected_windows(width: int):
    """Distinct window hashes per row, only the smallest of every ``width`` neighbours: enough
    for any stretch of ``WINDOW + width - 1`` tokens to keep one, and one that other values share
    if it has any."""
    def run(batches):
        for frame in batches:
            keys, found = [], []
            for key, text in zip(frame["id"], frame["text"]):
                tokens, own, kinds = template(text)
                windows = template_windows(tokens, own, kinds)
                if len(tokens) >= WINDOW and width > 1:
                    n = max(len(windows) - width + 1, 0)
                    windows = np.min([windows[k:k + n] for k in range(width)], axis=0)
                windows = np.unique(windows)
                keys.append(np.full(len(windows), key, dtype=np.int64))
                found.append(windows.view(np.int64))
            if keys:
                yield pd.DataFrame({"id": np.concatenate(keys), "window": np.concatenate(found)})
    return run


def find_contaminated(docs: DataFrame, benchmark: DataFrame, least_run: int = 13) -> DataFrame:
    """``doc_id``, ``item_id`` and ``n_matched`` for each document that holds at least
    ``least_run`` consecutive tokens of a benchmark item, wording or template. Where an item has
    little but names and numbers without operators, only its wording is found.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. An item of
    fewer than ``least_run`` tokens must be there as a whole; one of fewer than ``WINDOW`` tokens,
    which ordinary texts may hold too, matches only documents with no other words. Null texts and
    texts without words match nothing. A document that matches several items has a row for each;
    repeated rows of a document or item count once."""
    shape = "id long, window long"
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    questions = written(items.select(F.col("item_id").alias("id"), "text")
                        .mapInPandas(_selected_windows(1), shape)
                        .select(F.col("id").alias("item_id"), "window"), "item-windows")
    shortest = (items.select(F.regexp_count("text", F.lit(TOKEN)).alias("n"))
                .where(F.col("n") >= WINDOW).agg(F.min("n")).first()[0])
    width = min(least_run, shortest or least_run) - WINDOW + 1
    seen = texts.select(F.col("doc_id").alias("id"), "text").mapInPandas(
        _selected_windows(width), shape)
    pairs = written(seen.join(questions, "window").select(F.col("id").alias("doc_id"), "item_id")
                    .distinct(), "item-pairs")

    @F.pandas_udf("long")
    def matched(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([matched_tokens(a, b, least_run) for a, b in zip(left, right)],
                         dtype="int64")

    both = (texts.join(pairs, "doc_id")
            .join(items.withColumnRenamed("text", "_item"), "item_id"))
    return written(both.select("doc_id", "item_id", matched("text", "_item").alias("n_matched"))
                   .where("n_matched > 0").distinct(), "contaminated")


def judge_contamination(docs: DataFrame, benchmark: DataFrame, least_run: int = 13) -> DataFrame:
    """One row per document: ``doc_id``, ``contaminated``, ``item_id`` of the best matching item
    (smallest on ties; null if clean) and ``n_matched`` tokens."""
    found = find_contaminated(docs, benchmark, least_run)
    best = found.groupBy("doc_id").agg(F.min(F.struct(
        (-F.col("n_matched")).alias("n"), "item_id")).alias("best"))
    return (docs.select("doc_id").join(best, "doc_id", "left")
            .select("doc_id", F.col("best").isNotNull().alias("contaminated"),
                    F.col("best.item_id").alias("item_id"),
                    F.coalesce(-F.col("best.n"), F.lit(0)).alias("n_matched")))
