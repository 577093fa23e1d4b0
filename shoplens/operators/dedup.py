"""First-record-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """One whole row per non-null ``key``: the row that is smallest by ``order_by``.

    Written as ``min_by`` over a struct, with map-side partial aggregation: a key held by a third
    of all rows sends one candidate per map task to the shuffle, not all of its rows. Spark sorts
    the rows of each task for it, so pass only the columns needed as ``keep``. ``order_by`` must
    identify a row within a key for the result to be deterministic.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in order_by]
    fields = [c for c in keep if c != key]
    record = F.struct(*[F.col(c) for c in fields])
    rank = F.struct(*[F.col(c) for c in order_by])
    # The key comes from the grouping column, so a consumer that needs only the keys lets the
    # optimizer drop the min_by aggregate (and the wide columns it reads) altogether.
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(record, rank).alias("_kept"))
            .select(*[(F.col(key) if c == key else F.col("_kept").getField(c).alias(c))
                      for c in keep]))


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str],
                 keep: Sequence[str] | None = None) -> DataFrame:
    """One whole row per non-null ``key``: the row that is largest by ``order_by`` (the latest
    version of a file, say). A partially aggregated ``max_by``, like ``first_per_key``. Key and
    order have no part in it, so the optimizer drops it for a consumer that needs only those."""
    keep = list(keep) if keep is not None else list(df.columns)
    record = F.struct(*[F.col(c) for c in keep if c != key and c not in order_by])
    rank = F.struct(*[F.col(c) for c in order_by])
    source = {key: F.col(key)} | {c: F.col("_rank").getField(c) for c in order_by if c != key}
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(rank).alias("_rank"), F.max_by(record, rank).alias("_kept"))
            .select(*[source.get(c, F.col("_kept").getField(c)).alias(c) for c in keep]))
