"""Removing repeated runs of lines, found by winnowing.

A run is a stretch of consecutive lines with at least ``least_words`` words. For every line, the
shortest run starting there is a window, and the smallest line hash in each window is a
fingerprint. Two texts that share a run share its windows and so at least one fingerprint,
though only a few lines are ever joined. Around shared fingerprints the shortest runs that start
or end at each line are then compared as wholes, and every run that occurred before is deleted:
together they cover a longer repeat from its first line to its last."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.llm.tokens import mix

_BASE = 0x9E3779B97F4A7C15


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the lines with words: position in the text, hash without outer white space, words."""
    at, hashes, words = [], [], []
    for i, line in enumerate(text.split("\n")):
        n = len(line.split())
        if n:
            at.append(i)
            hashes.append(xxhash.xxh3_64_intdigest(line.strip().encode()))
            words.append(n)
    return (np.array(at, dtype=np.int32), np.array(hashes, dtype=np.uint64),
            np.array(words, dtype=np.int64))


def run_ends(words: np.ndarray, least_words: int) -> np.ndarray:
    """For each line from which enough words follow, the end of the shortest such run."""
    upto = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(upto, upto[:-1] + least_words)
    return ends[ends <= len(words)]


def run_starts(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line before which enough words stand, itself included: the start of the shortest
    such run, and its end."""
    upto = np.concatenate([[0], np.cumsum(words)])
    ends = np.flatnonzero(upto >= least_words)
    return np.searchsorted(upto, upto[ends] - least_words, side="right") - 1, ends


def window_minima(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The smallest hash of each window ``[i, ends[i])``, without repeats."""
    starts = np.arange(len(ends))
    spans = ends - starts
    out = np.empty(len(ends), dtype=np.uint64)
    table, width = hashes, 1  # table[i]: the smallest of ``width`` hashes from i on
    while len(ends) and width <= spans.max():
        own = np.flatnonzero((spans >= width) & (spans < 2 * width))
        out[own] = np.minimum(table[own], table[ends[own] - width])
        table = np.minimum(table[:-width], table[width:]) if len(table) > width else table
        width *= 2
    return np.unique(out)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per window ``[starts[i], ends[i])`` from prefix sums of a polynomial."""
    powers = np.full(len(hashes) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    inverse = np.full(len(hashes) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _fingerprints(least_words: int):
    def run(batches):
        for frame in batches:
            rows = []
            for key, text in zip(frame["doc_id"], frame["text"]):
                at, hashes, words = line_hashes(text)
                ends = run_ends(words, least_words)
                if len(ends):
                    marks = window_minima(hashes, ends)
                    order = np.sort(hashes)
                    times = (np.searchsorted(order, marks, side="right")
                             - np.searchsorted(order, marks))
                    rows.append((key, at, hashes.view(np.int64), words.astype(np.int32),
                                 marks.view(np.int64), times.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "lines", "words", "marks", "times"])
    return run


def _windows_around(least_words: int):
    def run(batches):
        for frame in batches:
            out = []
            for row in frame.itertuples(index=False):
                hashes = np.asarray(row.lines, dtype=np.int64)
                words = np.asarray(row.words, dtype=np.int64)
                ends = run_ends(words, least_words)
                before, upto = run_starts(words, least_words)
                other = ends[before] != upto  # not also the shortest run from its first line
                starts = np.concatenate([np.arange(len(ends)), before[other]])
                ends = np.concatenate([ends, upto[other]])
                marked = np.concatenate([[0], np.cumsum(np.isin(hashes, row.shared))])
                near = marked[ends] > marked[starts]
                starts, ends = starts[near], ends[near]
                at = np.asarray(row.at)
                out.append(pd.DataFrame({
                    "run": window_hashes(hashes.view(np.uint64), starts, ends).view(np.int64),
                    "doc_id": row.doc_id, "first": at[starts], "last": at[ends - 1]}))
            if out:
                yield pd.concat(out)
    return run


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc_id`` with ``runs``, an array of (``first``, ``last``) line positions of windows
    that occurred before: in a smaller ``doc_id``, or further up in the same document."""
    lines = written(docs.where(F.col("text").isNotNull()).select("doc_id", "text").mapInPandas(
        _fingerprints(least_words),
        "doc_id long, at array<int>, lines array<long>, words array<int>, marks array<long>, "
        "times array<int>"), "line-hashes")
    marks = lines.select("doc_id", F.explode(F.arrays_zip("marks", "times")).alias("m")).select(
        "doc_id", F.col("m.marks").alias("mark"), F.col("m.times").alias("times"))
    # Written before the join: with the aggregate in its plan, a common line could not be split.
    shared = written(marks.groupBy("mark").agg(F.sum("times").alias("n")).where("n > 1")
                     .select("mark"), "shared-lines")
    # A document's own fingerprints come back to it as one list, no longer than its lines.
    found = marks.join(shared, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("shared"))
    windows = written(
        lines.select("doc_id", "at", "lines", "words").join(found, "doc_id").mapInPandas(
            _windows_around(least_words), "run long, doc_id long, first int, last int"),
        "line-runs")
    origin = written(windows.groupBy("run").agg(
        F.min(F.struct("doc_id", "first")).alias("origin"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "run-origins")
    later = windows.join(origin, "run").where(F.struct("doc_id", "first") > F.col("origin"))
    return written(later.groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "last")).alias("runs")), "repeated-runs")


def _without_runs(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, runs):
        if found is None or text is None:
            out.append((text, 0))
            continue
        lines = text.split("\n")
        change = np.zeros(len(lines) + 1, dtype=np.int64)
        for run in found:
            change[run["first"]] += 1
            change[run["last"] + 1] -= 1
        gone = np.cumsum(change)[:-1] > 0
        out.append(("\n".join(line for line, g in zip(lines, gone) if not g), int(gone.sum())))
    return pd.DataFrame(out, columns=["text", "n_removed"])


def drop_repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with every later repeat of a run of lines cut from ``text``, and ``n_removed``,
    the number of lines cut.

    The first occurrence, by ``doc_id`` and then position, stays. Lines compare without outer
    white space; lines without words are skipped when runs are compared, and go only inside a
    deleted run. A text all of whose lines repeat becomes empty. Repeats that overlap
    themselves, such as one line many times over, shrink to their beginning. Null texts stay
    null, texts with fewer words than ``least_words`` stay as they are, and all other columns
    pass through. Rows with equal ``doc_id`` are treated as one document."""
    runs = repeated_runs(docs, least_words)
    others = [c for c in docs.columns if c not in ("text", "n_removed", "runs")]
    # The runs grow with the texts, so they are never broadcast, however few there are at first.
    joined = docs.select(*others, "text").join(runs.hint("merge"), "doc_id", "left")
    cut = joined.withColumn("_cut", F.pandas_udf(
        _without_runs, "struct<text string, n_removed long>")("text", "runs"))
    order = [F.col("_cut.text").alias("text") if c == "text" else F.col(c)
             for c in docs.columns if c in others or c == "text"]
    return cut.select(*order, F.col("_cut.n_removed").alias("n_removed"))
