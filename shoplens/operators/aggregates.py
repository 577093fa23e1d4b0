"""Aggregation helpers: top-k, shares of a total, running totals and calendar gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int = 10) -> DataFrame:
    """The k rows largest by ``measure`` (nulls last), ties to the smaller key (byte order).
    Planned as a TakeOrderedAndProject: each task keeps k rows, no full sort."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc(c) for c in keys]).limit(k)


def sum_or_zero(col: str | Column) -> Column:
    """A sum where an all-null group gives 0 instead of null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def global_value(df: DataFrame, expr: Column):
    """One aggregate over all rows, computed by the cluster (partial aggregates per task, one
    merge) and returned to the driver as a single Python value."""
    return df.agg(expr.alias("_v")).first()["_v"]


def with_total(df: DataFrame, value: str, total_name: str = "_total",
               bounded: bool = False) -> DataFrame:
    """Attach the sum of ``value`` over all rows to every row.

    ``bounded=True`` says ``df`` holds few rows whatever the data size (aggregates over a
    small domain such as payment methods or statuses); the total is then a window over all
    rows, evaluated lazily in the same plan. Otherwise the total is computed by the cluster as
    one number and attached as a literal, so a large ``df`` is never moved into one task."""
    if bounded:
        return df.withColumn(total_name, F.sum(value).over(Window.partitionBy()))
    total = global_value(df, F.sum(value))
    return df.withColumn(total_name, F.lit(total))


def with_share(df: DataFrame, value: str, name: str, scale: float = 1.0,
               bounded: bool = False) -> DataFrame:
    """``name`` = value / (sum of value over all rows) × scale, divided first."""
    return (with_total(df, value, bounded=bounded)
            .withColumn(name, F.col(value) / F.col("_total") * F.lit(scale))
            .drop("_total"))


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round a double half-to-even on its binary value, as numpy does: 3.125 gives 3.12 and
    1.015, stored just below, gives 1.01."""
    factor = 10.0 ** places
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def month_range(df: DataFrame, col: str) -> DataFrame:
    """One row per calendar month (its first day, ``month``) from the month of the smallest to
    the month of the largest non-null ``col`` (a date or timestamp); no rows when all are
    null. The bounds are one global aggregate (partial per task), exploded into months."""
    bounds = df.agg(F.min(F.col(col).cast("date")).alias("_lo"),
                    F.max(F.col(col).cast("date")).alias("_hi"))
    return (bounds.where(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                                         F.expr("INTERVAL 1 MONTH"))).alias("month")))


def global_running_sum(df: DataFrame, value: str, order: Sequence[Column], out: str) -> DataFrame:
    """Running sum of ``value`` over all rows in ``order`` (which must be a total order).

    Range-partitions by the order, sums within each partition with a window, then adds the
    totals of the earlier partitions (one row per partition, broadcast). No step moves all rows
    into one task. The partitioned rows are checkpointed so both uses see the same partitions.
    """
    from shoplens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_ptotal"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_ptotal").over(before), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def running_sum_by_key(df: DataFrame, key: str, order: Sequence[str], value: str,
                       out: str, seq_out: str | None = None) -> DataFrame:
    """Per ``key``, the running sum of ``value`` (and optionally the 1-based position) in
    ``order`` (a total order within the key).

    A plain window partitioned by key puts a hot key's rows into one task. Instead the rows are
    range-partitioned by (key, order), so a hot key spreads over many partitions; each partition
    computes local running sums, and per (partition, key) totals, a table of at most one row per
    partition and key, give each partition the sums of the earlier partitions."""
    from shoplens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(key)] + [F.col(c) for c in order]
    ranged = (df.repartitionByRange(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = (ranged.withColumn("_local", F.sum(value).over(within))
             .withColumn("_local_n", F.count(F.lit(1)).over(within)))
    totals = ranged.groupBy("_pid", key).agg(F.sum(value).alias("_pt"),
                                             F.count(F.lit(1)).alias("_pn"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", key,
                            F.coalesce(F.sum("_pt").over(before), F.lit(0)).alias("_off"),
                            F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off_n"))
    result = (local.join(offsets, ["_pid", key])
              .withColumn(out, F.col("_off") + F.col("_local")))
    if seq_out:
        result = result.withColumn(seq_out, (F.col("_off_n") + F.col("_local_n")).cast("int"))
    return result.drop("_pid", "_local", "_local_n", "_off", "_off_n")


def global_row_number(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """1-based position of every row in ``order`` (a total order) without a single-partition
    window: a running count over range partitions."""
    counted = global_running_sum(df.withColumn("_one", F.lit(1)), "_one", order, out)
    return counted.withColumn(out, F.col(out).cast("long")).drop("_one")


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per non-null value of ``col`` (a pandas-style value count without the sort)."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias(name)))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; a column missing from a frame is
    null there, so inputs of differing shapes combine into their union of columns."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result
