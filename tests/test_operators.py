"""Operators on small invented rows, against brute-force Python versions."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import baskets
from shoplens.operators.aggregates import global_row_number, running_sum_by_key, top_k
from shoplens.operators.components import connected_components
from shoplens.operators.dedup import first_per_key
from shoplens.plans import catalog_clusters
from shoplens.plans.sales_tables import build_fact, dedup_catalog


def test_first_per_key_keeps_whole_first_record(spark):
    rows = [("p1", "b", 0, "late", None), ("p1", "a", 5, "first", None), ("p1", "a", 7, None, 3),
            (None, "a", 0, "no id", 1), ("P1", "z", 0, "other case", 2)]
    df = spark.createDataFrame(rows, "id string, f string, pos int, name string, rating int")
    got = {r.id: (r.name, r.rating) for r in first_per_key(df, "id", ["f", "pos"]).collect()}
    assert got == {"p1": ("first", None), "P1": ("other case", 2)}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(k, v) for k, v in [("b", 5), ("a", 5), ("c", 9), ("d", None)]],
                               "k string, v int")
    assert [r.k for r in top_k(df, "v", "k", 3).collect()] == ["c", "a", "b"]


def test_running_sums_match_python(spark):
    # A hot key with many rows next to small ones.
    rows = [("hot", i, float(i % 7)) for i in range(500)] + \
           [(f"k{j}", i, 1.0) for j in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "key string, t int, v double").repartition(5)
    got = {(r.key, r.t): (r.run, r.seq) for r in
           running_sum_by_key(df, "key", ["t"], "v", "run", "seq").collect()}
    acc = {}
    for key, t, v in sorted(rows):
        s, n = acc.get(key, (0.0, 0))
        acc[key] = (s + v, n + 1)
        assert got[(key, t)] == (s + v, n + 1)
    ranked = global_row_number(df, [F.asc("key"), F.asc("t")], "rn").collect()
    order = sorted((r.key, r.t) for r in ranked)
    assert sorted((r.rn, (r.key, r.t)) for r in ranked) == list(enumerate(order, start=1))


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in pairs:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    nodes = [f"n{i:02d}" for i in range(30)]
    pairs = [(f"n{i:02d}", f"k{i // 3}") for i in range(0, 18)] + \
            [("n05", "k9"), ("n20", "k9"), ("n29", "k9"), ("n25", "k10")]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(pairs, "node string, key string"))
    assert {r.node: r.component for r in got.collect()} == _brute_components(pairs, nodes)


def test_duplicate_clusters_link_names_and_urls(spark):
    # Invented records: p1-p2 share a name, p2-p3 share a url, p4 stands alone.
    rows = [("A", "u1", "p1"), ("A", "u2", "p2"), ("B", "u2", "p3"), ("C", None, "p4"),
            (None, None, None)]
    df = spark.createDataFrame(rows, "name string, url string, objectID string")
    got = {r.objectID: (r.cluster_id, r.cluster_size)
           for r in catalog_clusters.product_duplicate_clusters(df).collect()}
    assert got == {"p1": ("p1", 3), "p2": ("p1", 3), "p3": ("p1", 3), "p4": ("p4", 1)}


def _brute_itemsets(basket_sets, min_count):
    counts = Counter()
    for items in basket_sets:
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


def test_itemsets_and_pairs_match_enumeration(spark):
    basket_rows = {"o1": "abc", "o2": "abd", "o3": "ab", "o4": "cd", "o5": "acd", "o6": "a"}
    rows = [(o, i) for o, items in basket_rows.items() for i in items] + [("o1", "a")]
    df = baskets.basket_items(spark.createDataFrame(rows, "o string, p string"), "o", "p")
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_itemsets(df, 2).collect()}
    assert got == _brute_itemsets([set(v) for v in basket_rows.values()], 2)
    pairs = {(r.item_a, r.item_b): r.baskets for r in baskets.copurchase_pairs(df, 2).collect()}
    assert pairs == {k: v for k, v in got.items() if len(k) == 2}


def test_frequent_itemsets_on_real_baskets_match_enumeration(spark, small_root):
    from shoplens.plans import market_basket
    lines = spark.read.parquet(f"{small_root}/order_lines.parquet")
    got = {tuple(r["items"]): r["orders"]
           for r in market_basket.frequent_itemsets(lines).collect()}
    pairs = market_basket.order_baskets(lines).collect()
    sets = {}
    for r in pairs:
        sets.setdefault(r.basket, set()).add(r.item)
    n = market_basket.order_count(lines)
    want = _brute_itemsets(list(sets.values()), baskets.min_support_count(n))
    assert got == want
