"""Removing byte strings that occur more than once, by prefix doubling.

A suffix array groups equal strings by ranking positions on short prefixes and then ranking
pairs of ranks at growing offsets. The same doubling decides here which strings of ``length``
bytes repeat: a string's name is a hash of the names of its two halves, and positions whose half
is already unique drop out before the next round. Two things keep the rounds small:

- In the first round one position per neighbourhood stands for all. It is the one with the
  smallest name, so equal strings agree on it, and if it is unique they are too.
- In the last round names travel packed, one row per bucket of names, and a string that a task
  sees more than once sends its name only once."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.llm.tokens import mix, polynomial_names

_PIECE = 1 << 19
_NAMES_PER_BUCKET = 1_000_000
_NAMES_PER_ROUND = 1 << 18  # that a task holds before it sends them


def _pieces(n: int, overlap: int):
    """Slices of a text of ``n`` bytes, each sharing ``overlap`` bytes with the next."""
    for start in range(0, max(1, n - overlap), _PIECE):
        yield start, min(n, start + _PIECE + overlap)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def sampled_names(data: np.ndarray, length: int) -> np.ndarray:
    """Names of half-length strings such that every string of ``length`` bytes holds one, chosen
    by its content alone: the smallest. Once for each position chosen."""
    half = length // 2
    width, found = length - half + 1, []
    for low, high in _pieces(len(data), length - 1):
        names = polynomial_names(data[low:high], half)
        # The largest of the minima of all windows that hold a position is its own name only if
        # one of them chose it.
        minima = np.concatenate([np.zeros(width - 1, np.uint64), sliding_minimum(names, width),
                                 np.zeros(width - 1, np.uint64)])
        found.append(names[~sliding_minimum(~minima, width) == names])
    return np.concatenate(found)


def _first_round(length: int):
    def run(batches):
        for frame in batches:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "names": [
                sampled_names(np.frombuffer(text.encode(), dtype=np.uint8), length).view(np.int64)
                for text in frame["text"]]})
    return run


def open_starts(names: np.ndarray, repeated: np.ndarray, width: int) -> np.ndarray:
    """Starts whose neighbourhood of ``width`` half-length names has a repeated minimum."""
    smallest = sliding_minimum(names, width)
    place = np.minimum(np.searchsorted(repeated, smallest), len(repeated) - 1)
    return np.flatnonzero(repeated[place] == smallest)


def _open_names(text: str, repeated: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the strings of a text that may repeat, and the names of these strings."""
    half = length // 2
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    repeated = np.sort(np.asarray(repeated, dtype=np.int64).view(np.uint64))
    starts, names = [], []
    for low, high in _pieces(len(data), length - 1):
        halves = polynomial_names(data[low:high], half)
        second = polynomial_names(data[low + half:high], length - half)
        here = open_starts(halves, repeated, length - half + 1)
        starts.append((here + low).astype(np.int32))
        names.append(mix(mix(halves[here]) + second[here]))
    return np.concatenate(starts), np.concatenate(names)


def _steps(values: np.ndarray) -> bytes:
    """Numbers as steps from one to the next, which are mostly small and compress well."""
    return np.diff(values, prepend=values.dtype.type(0)).tobytes()


def _from_steps(parts: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[
        np.cumsum(np.frombuffer(part, dtype=kind), dtype=kind) for part in parts]])


def packed_names(keys: np.ndarray, starts: np.ndarray, names: np.ndarray,
                 buckets: int) -> pd.DataFrame:
    """One row per bucket with the names, starts and documents (``keys``) that belong there.

    A name that occurs here more than once repeats for sure. One of its places then asks for
    all, so a very common string sends one name from here, not one for each copy. Its places
    travel without names, in buckets dealt by document."""
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    later, known = np.zeros((2, len(names)), dtype=bool)
    later[order[1:][same]] = True
    known[order[1:][same]] = known[order[:-1][same]] = True

    def rows(which: np.ndarray, bucket: np.ndarray, named: bool) -> pd.DataFrame:
        which = which[np.argsort(bucket, kind="stable")]
        bucket = np.sort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = [which[low:high] for low, high in zip(cuts, [*cuts[1:], len(which)])]
        return pd.DataFrame({
            "bucket": bucket[cuts].astype(np.int32), "keys": [_steps(keys[p]) for p in parts],
            "starts": [_steps(starts[p]) for p in parts],
            "names": [names[p].tobytes() if named else None for p in parts]})

    asking, known = np.flatnonzero(~later), np.flatnonzero(known)
    return pd.concat([
        rows(asking, (names[asking] % np.uint64(buckets)).astype(np.int64), True),
        rows(known, keys[known] % buckets, False)])


def _last_round(length: int, buckets: int):
    def run(batches):
        held, size = [], 0
        for frame in batches:
            for row in frame.itertuples(index=False):
                starts, names = _open_names(row.text, row.repeated, length)
                held.append((np.full(len(starts), row.doc_id, dtype=np.int64), starts, names))
                size += len(starts)
                if size >= _NAMES_PER_ROUND:
                    yield packed_names(*map(np.concatenate, zip(*held)), buckets)
                    held, size = [], 0
        if size:
            yield packed_names(*map(np.concatenate, zip(*held)), buckets)
    return run


def _repeated_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The starts of names that occur twice in one bucket, or are known to repeat, per document."""
    asking = rows["names"].notna()
    names = np.frombuffer(b"".join(rows["names"][asking]), dtype=np.uint64)
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    again = np.zeros(len(names), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    del names, order, same

    def places(column: str, kind: type) -> np.ndarray:
        return np.concatenate([_from_steps(rows[column][asking], kind)[again],
                               _from_steps(rows[column][~asking], kind)])

    keys, starts = places("keys", np.int64), places("starts", np.int32)
    order = np.argsort(keys, kind="stable")
    keys, starts = keys[order], starts[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return pd.DataFrame({"doc_id": keys[np.concatenate([[0], cuts])] if len(keys) else keys,
                         "starts": [_steps(p) for p in np.split(starts, cuts) if len(p)]})


def _cut(length: int):
    def run(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, parts in zip(texts, found):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            for part in parts:
                starts = np.unique(np.cumsum(np.frombuffer(part, dtype=np.int32)))
                change[starts] += 1
                change[starts + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            rest = data[~gone].tobytes()
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
            out.append((int(gone.sum()), len(edges) // 2, hashlib.sha256(rest).hexdigest(),
                        edges.tolist()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept_sha256", "removed"])
    return run


def drop_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Strings are judged
    on the texts as given, overlapping ones too, and never cross documents. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` of the bytes
    that stay and ``removed``, the start and end offsets of the runs in turn. Null counts as
    empty; texts shorter than ``length`` stay whole. Texts that occur more than once in full are
    removed as wholes, and one of them stands for all in the search."""
    body = F.coalesce(F.col("text"), F.lit("")).alias("text")
    texts = docs.select("doc_id", body)
    sizes = written(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                 F.sha2("text", 256).alias("sha")), "text-hashes")
    same = (sizes.where(F.col("n_bytes") >= length).groupBy("sha")
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    copies = written(sizes.join(same, "sha").select("doc_id", "first"), "text-copies")
    later = copies.where(F.col("doc_id") != F.col("first")).select("doc_id")

    long = texts.where(F.octet_length("text") >= length)
    sampled = written(long.mapInPandas(
        _first_round(length), "doc_id long, names array<long>"), "string-samples")
    sampled = sampled.join(later, "doc_id", "left_anti")
    single = sampled.select("doc_id", F.explode("names").alias("name"))
    shared = written(single.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
                     .select("name"), "shared-names")
    repeated = single.join(shared.hint("merge"), "name").groupBy("doc_id").agg(
        F.collect_set("name").alias("repeated"))
    left = written(long.join(repeated, "doc_id"), "string-candidates")

    total = left.agg(F.sum(F.size("repeated"))).first()[0] or 0
    buckets = max(64, total * length // 4 // _NAMES_PER_BUCKET)
    found = (left.mapInPandas(_last_round(length, buckets),
                              "bucket int, keys binary, starts binary, names binary")
             .groupBy("bucket").applyInPandas(_repeated_in_bucket, "doc_id long, starts binary")
             .groupBy("doc_id").agg(F.collect_list("starts").alias("found")))
    cut = F.pandas_udf(_cut(length), "n_removed long, n_spans long, kept_sha256 string, "
                                     "removed array<long>")
    changed = (left.select("doc_id", "text").join(found, "doc_id")
               .join(copies.select("doc_id"), "doc_id", "left_anti")
               .select("doc_id", cut("text", "found").alias("cut")))
    whole = copies.select("doc_id", F.lit(True).alias("whole"))
    nothing = hashlib.sha256(b"").hexdigest()

    def pick(gone, partly, same):
        return F.when(F.col("whole"), gone).otherwise(F.coalesce(partly, same))

    return (sizes.join(whole, "doc_id", "left").join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes",
        pick(F.col("n_bytes"), F.col("cut.n_removed"), F.lit(0)).alias("n_removed"),
        pick(F.lit(1), F.col("cut.n_spans"), F.lit(0)).cast("long").alias("n_spans"),
        pick(F.lit(nothing), F.col("cut.kept_sha256"), F.col("sha")).alias("kept_sha256"),
        pick(F.array(F.lit(0).cast("long"), F.col("n_bytes")), F.col("cut.removed"),
             F.array().cast("array<long>")).alias("removed")))
