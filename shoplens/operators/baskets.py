"""Market-basket operators over (basket, item) rows: co-purchase pairs, one-to-one association
rules and frequent itemsets of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) pairs with both present: repeated lines and items count once."""
    return (df.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
            .where(F.col("basket").isNotNull() & F.col("item").isNotNull())
            .distinct())


def item_support(items: DataFrame) -> DataFrame:
    """Number of baskets holding each item."""
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))


def copurchase_pairs(items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Unordered item pairs (item_a < item_b) found together in at least ``min_baskets``.

    Items in fewer than ``min_baskets`` baskets cannot be part of such a pair, so they are
    removed first (a semi join with the frequent items); the remaining baskets are joined with
    themselves on the basket id. The pair rows a basket yields are exactly the pairs it
    contributes to the counts."""
    frequent = item_support(items).where(F.col("baskets") >= min_baskets).select("item")
    kept = items.join(frequent, "item", "left_semi")
    a = kept.select("basket", F.col("item").alias("item_a"))
    b = kept.select("basket", F.col("item").alias("item_b"))
    return (a.join(b, "basket").where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_baskets))


def association_rules(items: DataFrame, n_baskets: int, min_baskets: int = 2) -> DataFrame:
    """Rules antecedent -> consequent for pairs together in at least ``min_baskets`` baskets,
    both directions, with support (baskets with both), confidence and lift. ``n_baskets`` is
    the number of baskets (including empty ones)."""
    pairs = copurchase_pairs(items, min_baskets)
    both = (pairs.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"),
                         "baskets")
            .unionByName(pairs.select(F.col("item_b").alias("antecedent"),
                                      F.col("item_a").alias("consequent"), "baskets")))
    support = item_support(items)
    ante = support.select(F.col("item").alias("antecedent"), F.col("baskets").alias("_na"))
    cons = support.select(F.col("item").alias("consequent"), F.col("baskets").alias("_nc"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("baskets") / F.col("_na")
    return rules.select("antecedent", "consequent", F.col("baskets").alias("support"),
                        confidence.alias("confidence"),
                        (confidence / (F.col("_nc") / F.lit(n_baskets))).alias("lift"))


def frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """Every item set contained in at least ``min_count`` baskets, with Spark ML's FP-growth:
    no candidate generation, the frequent-pattern tree is partitioned by item across tasks.
    Returns ``items`` (sorted), ``size`` and ``baskets``."""
    from pyspark.ml.fpm import FPGrowth

    sets = items.groupBy("basket").agg(F.collect_set("item").alias("items"))
    n = sets.count()
    if n == 0:
        return items.sparkSession.createDataFrame(
            [], "items array<string>, size int, baskets bigint")
    # FP-growth keeps itemsets with freq >= ceil(minSupport * n); aim between two integers.
    min_support = (min_count - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(sets)
    freq = model.freqItemsets
    return freq.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("baskets"))


def min_support_count(n_baskets: int, share: float = 0.001, floor: int = 2) -> int:
    """max(floor, ceiling(share × number of baskets))."""
    return max(floor, math.ceil(share * n_baskets))
