"""Exact Jaccard join of documents over word shingles, by token-combination prefixes.

Texts that share at least the threshold of their shingles are linked; a document's component is
everything reachable by links. The join never compares all pairs:

1. Texts with the same shingle set form one class, and one of them stands for it.
2. A fifth of each set, the shingles with the smallest hashes, shows whether a text shares enough
   with others to have a partner at all. Most texts do not and drop out.
3. The sets of the rest are ordered from rare to frequent shingles. A prefix filter keeps the
   rarest, just so many that a linked partner of a given size cannot lack them all. Rare
   shingles are indexed one by one. Frequent ones, which alone would bring unrelated texts
   together, are dealt into classes and indexed as pairs within a class; a class of n then
   counts for n - 1, so prefixes that reach frequent shingles extend further.
4. Texts that share an index entry are verified on their whole sets: first each text with the
   most typical of its partners, which joins large groups of near copies in a star.
5. Where an entry still holds texts of different components, each text is reduced to its
   difference from the entry's most typical text. Edited copies of one text share nearly all
   shingles but few edits, and two that are both far from the centre link only if they share
   many. Differences get a prefix index of their own, and texts that meet there are verified."""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.llm.tokens import WHITE_SPACE, mix, shingle_hashes, span_hashes, word_spans
from shoplens.operators.components import connected_components

FREQUENT = 16  # texts that share a shingle before it is indexed in pairs only


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words (A-Z lower-cased); of the whole
    text if it has fewer; empty without words."""
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    return np.unique(shingle_hashes(span_hashes(data, *word_spans(data, WHITE_SPACE)), size))


class Prefixes:
    """Sizes of prefixes for one threshold, ``percent`` / 100 of the union."""

    def __init__(self, percent: int):
        self.percent = percent
        self.least = math.ceil(percent / (100 - percent))  # smaller sets link only with equals

    def missing(self, n: int) -> int:
        """The most shingles of a set of ``n`` that a linked set can lack."""
        return n - -(-n * self.percent // 100)

    def low_size(self, n: int) -> int:
        """Shingles of a set to compare first. A linked set that is not cut lower shares at
        least ``low_shared`` of them."""
        return self.missing(n) + self.low_shared(n)

    def low_shared(self, n: int) -> int:
        return min(n - self.missing(n), self.missing(n) + 2)

    def low_needed(self, n: int) -> int:
        """Shingles of the low part that any linked set holds as well."""
        return self.low_shared(max(1, n * self.percent // 100))

    def entries(self, n: int, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Index entries of a set of ``n`` shingles. ``tokens`` are those that other sets hold
        too, with the number of sets; the rest, unique to it, are rarer still and need none.

        A set is indexed once for every size class of partners, as the size of both decides how
        many shingles they must share."""
        order = np.lexsort((tokens, counts))
        tokens, rare = tokens[order], int((counts < FREQUENT).sum())
        unique, own, found = n - len(tokens), size_class(n), []
        smallest, largest = -(-n * self.percent // 100), n * 100 // self.percent
        for other in range(size_class(smallest), size_class(largest) + 1):
            partner = max(smallest, least_size(other))
            shared = -(-self.percent * (n + partner) // (100 + self.percent))
            needed = n - shared + 1 - unique
            if needed <= 0:
                continue
            low, high = min(own, other), max(own, other)
            salt = mix(np.array([low << 32 | high], dtype=np.uint64))
            found.append(mix(tokens[:min(needed, rare)] + salt))
            needed -= rare
            if needed > 0:
                kinds = max(1, least_size(low) * (100 - self.percent) // 200)
                frequent = tokens[rare:]
                kind = mix(frequent ^ salt) % np.uint64(kinds)
                by_kind = np.argsort(kind, kind="stable")
                repeat = np.zeros(len(frequent), dtype=bool)
                repeat[by_kind[1:]] = kind[by_kind[1:]] == kind[by_kind[:-1]]
                by_kind = by_kind[by_kind <= np.searchsorted(np.cumsum(repeat), needed)]
                step = 1
                while True:  # pairs of neighbours, of next but one, ... within a kind
                    first, second = by_kind[:-step], by_kind[step:]
                    same = kind[first] == kind[second]
                    if not same.any():
                        break
                    found.append(mix(mix(frequent[first[same]] + salt) + frequent[second[same]]))
                    step += 1
        return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)


    def difference_entries(self, centre: int, centre_size: int, n: int, apart: int,
                           tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Index entries of a set of ``n`` shingles that differs from the centre's set in
        ``apart``; ``tokens`` are those differences that other sets of the centre share.

        ``excess`` grows with the distance from the centre. Two sets link if twice their common
        differences, times ``whole``, reach the sum of both excesses less ``linked``. Sets up
        to ``linked`` link with the centre itself and need not meet each other. A set is indexed
        once for every class of partners' excess."""
        whole, part = 100 + self.percent, 100 - self.percent
        linked = 2 * part * centre_size
        width = max(whole, linked // 8)
        excess = whole * apart + part * (centre_size - n)
        largest = n * 100 // self.percent
        nearest = whole * apart - part * (n + largest) + part * (centre_size - largest)
        furthest = 2 * whole * len(tokens) + linked - excess
        own = (excess - linked - 1) // width  # below 0: linked with the centre
        lowest = max(-linked - 1, nearest - linked - 1) // width
        tokens = tokens[np.lexsort((tokens, counts))]
        unique, found = apart - len(tokens), []
        for other in range(lowest if own >= 0 else 0, (furthest - linked - 1) // width + 1):
            least = other * width + linked + 1
            common = max(1, -(-(excess + least - linked) // (2 * whole)))
            needed = apart - common + 1 - unique
            if needed > 0:
                low, high = min(own, other), max(own, other)
                salt = mix(np.array([centre, low, high], dtype=np.int64).view(np.uint64))
                found.append(mix(tokens[:needed] + mix(salt[:1] + salt[1:2] * np.uint64(3)
                                                       + salt[2:] * np.uint64(5))))
        return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)


def size_class(n: int) -> int:
    """Sizes within about 3 % of each other."""
    return int(math.log(n) / math.log(1.03))


@functools.lru_cache(maxsize=None)
def least_size(of_class: int) -> int:
    n = max(1, int(1.03 ** of_class) - 1)
    while size_class(n) < of_class:
        n += 1
    return n


def _features(size: int, prefixes: Prefixes):
    def run(batches):
        for frame in batches:
            rows = []
            for key, text in zip(frame["doc_id"], frame["text"]):
                found = shingle_set(text, size)
                n = len(found)
                low = found[:prefixes.low_size(n)] if n >= prefixes.least else found[:0]
                # Two sums over differently mixed hashes identify the set.
                rows.append((key, n, int(found.sum().view(np.int64)) if n else 0,
                             int(mix(found).sum().view(np.int64)) if n else 0,
                             prefixes.low_needed(n) if n else 0, low.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set1", "set2", "needed", "low"])
    return run


def _entries(prefixes: Prefixes):
    def run(batches):
        for frame in batches:
            out = []
            for key, n, tokens, counts in zip(frame["doc_id"], frame["n"], frame["tokens"],
                                              frame["counts"]):
                own = prefixes.entries(n, np.asarray(tokens, dtype=np.int64).view(np.uint64),
                                       np.asarray(counts, dtype=np.int64))
                out.append(pd.DataFrame({"entry": own.view(np.int64), "doc_id": key, "n": n,
                                         "held": len(tokens)}))
            if out:
                yield pd.concat(out)
    return run


def _sets(size: int):
    def run(batches):
        for frame in batches:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "shingles": [
                shingle_set(text, size).view(np.int64) for text in frame["text"]]})
    return run


def _differences(percent: int):
    def run(batches):
        for frame in batches:
            rows = []
            for node, centre, x, y in zip(frame["a"], frame["b"], frame["_x"], frame["_y"]):
                apart = np.setxor1d(x, y, assume_unique=True)
                linked = (100 + percent) * len(apart) <= (100 - percent) * (len(x) + len(y))
                rows.append((node, centre, len(x), len(y), linked, apart))
            yield pd.DataFrame(rows, columns=["node", "centre", "n", "size", "linked", "apart"])
    return run


def _difference_entries(prefixes: Prefixes):
    def run(batches):
        for frame in batches:
            out = []
            for row in frame.itertuples():
                own = prefixes.difference_entries(
                    row.centre, row.size, row.n, row.differing,
                    np.asarray(row.tokens, dtype=np.int64).view(np.uint64),
                    np.asarray(row.counts, dtype=np.int64))
                out.append(pd.DataFrame({"entry": own.view(np.int64), "node": row.node}))
            if out:
                yield pd.concat(out)
    return run


def _linked(percent: int):
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)
    return run


def verified_links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole shingle sets reach the threshold."""
    linked = F.pandas_udf(_linked(percent), "boolean")
    return written(_with_sets(sets, pairs).where(linked("_x", "_y")).select("a", "b"),
                   "shingle-links")


def _with_sets(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_y"))
    return pairs.join(left, "a").join(right, "b")


def _with_counts(sets: DataFrame, tokens: str, node: str = "doc_id", *within: str) -> DataFrame:
    """One row per text and shingle that several texts hold, with their number. With ``within``,
    texts are counted for each value of these columns apart."""
    single = sets.select(node, *within, F.explode(tokens).alias("token"))
    shared = single.groupBy("token", *within).agg(F.count("*").alias("count")).where("count > 1")
    return single.join(shared, ["token", *within])


def _links_in_groups(sets: DataFrame, groups: DataFrame, components: DataFrame,
                     percent: int) -> DataFrame:
    """Links between texts (``a``) that have a centre (``b``) in common, as far as they join
    different components."""
    apart = written(_with_sets(sets, groups).mapInPandas(
        _differences(percent), "node long, centre long, n int, size int, linked boolean, "
                               "apart array<long>"), "shingle-differences")
    shared = (_with_counts(apart, "apart", "node", "centre").groupBy("node", "centre")
              .agg(F.collect_list(F.struct("token", "count")).alias("held")))
    profiles = (apart.select("node", "centre", "n", "size", F.size("apart").alias("differing"))
                .join(shared, ["node", "centre"])
                .select("node", "centre", "n", "size", "differing",
                        F.col("held.token").alias("tokens"), F.col("held.count").alias("counts")))
    index = written(profiles.mapInPandas(_difference_entries(Prefixes(percent)),
                                         "entry long, node long").join(components, "node"),
                    "shingle-difference-index")
    one, two = (index.select("entry", F.col("node").alias(name),
                             F.col("component").alias(f"component{i}"))
                for i, name in ((1, "a"), (2, "b")))
    met = written(one.join(two, "entry").where("component1 < component2")
                  .select("a", "b").distinct(), "shingle-rest")
    to_centre = apart.where("linked").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return to_centre.union(verified_links(sets, met, percent))


def _possible(percent: int, one: str, two: str) -> Column:
    """Whether two sets can link at all: neither holds what is unique to the other."""
    most = F.least(f"{one}.held", f"{two}.held")
    return (100 + percent) * most >= percent * (F.col(f"{one}.n") + F.col(f"{two}.n"))


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(
        links.select("b", "b"))
    return connected_components(nodes, edges)


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents link when
    their sets of ``size``-word shingles share at least ``percent`` % of their union.
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included. A null or
    empty text, or one of white space, has no shingles and links with nothing. Repeated rows
    link with each other like any equal texts."""
    prefixes = Prefixes(percent)
    features = written(docs.select("doc_id", "text").mapInPandas(
        _features(size, prefixes), "doc_id long, n int, set1 long, set2 long, needed int, "
                                   "low array<long>"),
        "shingle-features")
    same = ["n", "set1", "set2"]
    classes = written(features.where("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "shingle-classes")
    copies = classes.where("copies > 1")
    members = features.select("doc_id", *same).join(copies, same).select("doc_id", "class_id")
    later = written(members.where("doc_id > class_id"), "shingle-copies")

    unlike = features.where(F.size("low") > 0).join(later, "doc_id", "left_anti")
    held = _with_counts(unlike, "low").groupBy("doc_id").agg(F.count("*").alias("held"))
    related = written(unlike.select("doc_id", "needed").join(held, "doc_id")
                      .where("held >= needed").select("doc_id"), "shingle-related")
    sets = written(docs.select("doc_id", "text").join(related, "doc_id", "left_semi").mapInPandas(
        _sets(size), "doc_id long, shingles array<long>"), "shingle-sets")
    profiles = (_with_counts(sets, "shingles").groupBy("doc_id")
                .agg(F.collect_list(F.struct("token", "count")).alias("held"))
                .join(features.select("doc_id", "n"), "doc_id")
                .select("doc_id", "n", F.col("held.token").alias("tokens"),
                        F.col("held.count").alias("counts")))
    index = written(profiles.mapInPandas(
        _entries(prefixes), "entry long, doc_id long, n int, held int"), "shingle-index")

    # The text with the fewest shingles of its own is the most typical holder of an entry.
    typical = F.struct((F.col("n") - F.col("held")).alias("own"), "doc_id", "n", "held")
    centre = index.groupBy("entry").agg(F.min(typical).alias("c"), F.count("*").alias("times")
                                        ).where("times > 1").drop("times")
    met = written(index.select("entry", "doc_id", F.struct("n", "held").alias("s"))
                  .join(centre, "entry"), "shingle-meetings")
    star = written(met.where((F.col("doc_id") != F.col("c.doc_id")) & _possible(percent, "s", "c"))
                   .groupBy(F.col("doc_id").alias("a"))
                   .agg(F.min("c").getField("doc_id").alias("b")), "shingle-star")
    links = verified_links(sets, star, percent)
    nodes = written(met.select(F.col("doc_id").alias("node")).distinct(), "shingle-nodes")
    components = written(_components(nodes, links), "shingle-components")

    # Entries that still bring different components together.
    placed = met.select("entry", F.col("doc_id").alias("node"), F.col("c.doc_id").alias("centre")
                        ).join(components, "node")
    split = placed.groupBy("entry").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    groups = written(placed.where("node != centre").join(split.select("entry"), "entry")
                     .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct(),
                     "shingle-groups")
    if not groups.isEmpty():
        more = _links_in_groups(sets, groups, components, percent)
        components = written(_components(nodes, links.union(more)), "shingle-components")

    class_of = F.coalesce("class_id", "doc_id").alias("node")
    return (features.select("doc_id", F.col("n").cast("long").alias("n_shingles"))
            .join(later, "doc_id", "left").select("doc_id", "n_shingles", class_of)
            .join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
