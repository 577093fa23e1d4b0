"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target number of words from its weight. It contributes as many complete
passes over its documents as fit the target, and fills the rest with a sample: every document
draws an exponential key divided by its quality weight (the Efraimidis-Spirakis scheme), the
source's documents are taken in key order, and a running sum of sizes stops at the budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.operators.aggregates import running_sum_by_key

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str = "text") -> Column:
    """Words between ASCII white space in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, max_passes: int) -> DataFrame:
    """``sizes`` has one row per source with ``source_size``. Adds ``target``: the source's
    share of all words by ``weight``, stopped at ``max_passes`` times its size, with the excess
    shared among the others by weight until none is above.

    That fixed point is ``min(cap, level * weight)`` for one common level. With sources ordered
    by cap / weight, the level is the largest of (words not yet capped) / (weight not yet
    capped) over the order."""
    weighted = (sizes.withColumn("_w", weight.cast("double"))
                .withColumn("_cap", F.col("source_size") * F.lit(float(max_passes))))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), "_id")
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
    return (weighted.withColumn("_level", left / F.sum("_w").over(from_here))
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least("_cap", F.col("_level") * F.col("_w")))
            .drop("_w", "_cap", "_level"))


def mix_sources(docs: DataFrame, quality: Column, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                max_passes: int = 3, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. ``quality`` is
    a positive weight per document: higher is likelier to be in the partial pass. Sources are
    ordered by code point, null last as a source of its own, and take ``weights`` in turn.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``taken``
    (words the mix takes, repeats counted). A document without words has size 0 and takes 0;
    repeated rows count as documents of their own; an empty table gives no rows. Keys depend
    only on ``doc_id`` and ``seed``, so a rerun gives the same mix.

    A source that holds most rows is spread over range partitions by key; only per-partition
    totals meet, so no task holds a whole source."""
    uniform = ((F.xxhash64(F.col("doc_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))
                + F.lit(0.5)) / F.lit(float(1 << 52)))
    weight = F.when(quality > 0, quality).otherwise(F.lit(1e-6))
    sized = written(docs.select(
        "doc_id", "source", n_words().alias("size"),
        (-F.log(uniform) / weight).alias("_key")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("_id") - 1) % len(weights) + 1).cast("int"))
    targets = written(source_targets(sources, turn, max_passes), "mix-targets")
    joined = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
              .drop(targets["source"]))
    summed = running_sum_by_key(joined, "_id", ["_key", "doc_id"], "size", "_upto")
    passes = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("_passes") * F.col("source_size")
    # A document joins the partial pass if that brings the running sum nearer to the budget.
    nearer = F.col("_upto") * 2 - F.col("size") <= 2 * rest
    return (summed.withColumn("_passes", passes)
            .withColumn("taken", (F.col("size") * (F.col("_passes")
                                                   + F.when(nearer, 1).otherwise(0))).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))
