"""Bucket listings: snapshots of every object (path, size, generation) taken over time.

Snapshots are numbered once (a tiny aggregate, one row per snapshot), so comparing a snapshot
with the previous one becomes an equi-join on (path, snapshot number) instead of a window over
all objects of the bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTING_COLUMNS = ["snapshot_at", "path", "size_bytes", "updated_at", "generation", "md5_hash"]


def _numbered(listings: DataFrame) -> DataFrame:
    """Listing rows (copies removed) with ``snap``, the 1-based number of their snapshot."""
    rows = listings.select(*LISTING_COLUMNS).dropDuplicates(["path", "snapshot_at"])
    snaps = listings.select("snapshot_at").distinct()
    numbered = snaps.withColumn("snap", F.row_number().over(Window.orderBy("snapshot_at")))
    return rows.join(F.broadcast(numbered), "snapshot_at")


def object_kind(path: Column) -> Column:
    """What an object of the bucket holds, by its path."""
    return (F.when(path.startswith("orders/") & path.endswith(".csv"), F.lit("orders"))
            .when(path.startswith("products/") & path.endswith(".json"), F.lit("products"))
            .otherwise(F.lit("other")))


def list_source_files(listings: DataFrame) -> DataFrame:
    """Every object of the latest snapshot with size, update time and kind: 'orders' for
    orders/...csv, 'products' for products/...json, else 'other'. Nothing is skipped, including
    names starting with '_' or '.'."""
    latest = listings.agg(F.max("snapshot_at").alias("snapshot_at"))
    rows = (listings.join(F.broadcast(latest), "snapshot_at")
            .dropDuplicates(["path"]))
    return rows.select("path", "size_bytes", "updated_at", object_kind(F.col("path")).alias("kind"))


def sync_bucket_objects(listings: DataFrame) -> DataFrame:
    """Per snapshot, the objects a mirror must fetch ('added', 'updated') or remove
    ('deleted') compared with the previous snapshot (the first against an empty bucket)."""
    cur = _numbered(listings)
    snaps = cur.select("snap", "snapshot_at").distinct()
    prev = cur.select("path", (F.col("snap") + 1).alias("snap"),
                      F.col("generation").alias("_prev_gen"))
    # Deletions found after the last snapshot have no snapshot to belong to; the inner join
    # with the snapshot numbers drops them.
    both = (cur.drop("snapshot_at").join(prev, ["path", "snap"], "full_outer")
            .join(F.broadcast(snaps), "snap"))
    change = (F.when(F.col("generation").isNull(), F.lit("deleted"))
              .when(F.col("_prev_gen").isNull(), F.lit("added"))
              .when(F.col("generation") != F.col("_prev_gen"), F.lit("updated")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("snapshot_at", "path", "change", "generation", "size_bytes"))


def object_change_history(listings: DataFrame) -> DataFrame:
    """One row per listed (path, generation): first and last snapshot listing it, how many
    snapshots do, its size and update time, and the generation that replaced it in the next
    snapshot after it was last seen (null if the path is gone then or no snapshot follows)."""
    cur = _numbered(listings)
    versions = (cur.groupBy("path", "generation")
                .agg(F.min("snapshot_at").alias("first_seen"),
                     F.max("snapshot_at").alias("last_seen"),
                     F.count(F.lit(1)).alias("snapshots"),
                     F.max("snap").alias("_last_snap"),
                     F.min_by("size_bytes", "snapshot_at").alias("size_bytes"),
                     F.min_by("updated_at", "snapshot_at").alias("updated_at")))
    following = cur.select("path", (F.col("snap") - 1).alias("_last_snap"),
                           F.col("generation").alias("replaced_by"))
    return (versions.join(following, ["path", "_last_snap"], "left")
            .select("path", "generation", "first_seen", "last_seen", "snapshots", "size_bytes",
                    "updated_at", "replaced_by"))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL for the same results.

LIST_SOURCE_FILES_SQL = """
SELECT DISTINCT path, size_bytes, updated_at,
       CASE WHEN starts_with(path, 'orders/') AND ends_with(path, '.csv') THEN 'orders'
            WHEN starts_with(path, 'products/') AND ends_with(path, '.json') THEN 'products'
            ELSE 'other' END AS kind
FROM object_listings WHERE snapshot_at = (SELECT max(snapshot_at) FROM object_listings)
"""

_NUMBERED_SQL = """
WITH l AS (SELECT DISTINCT snapshot_at, path, size_bytes, updated_at, generation FROM object_listings),
s AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS snap
      FROM (SELECT DISTINCT snapshot_at FROM object_listings)),
n AS (SELECT l.*, s.snap FROM l JOIN s USING (snapshot_at))
"""

SYNC_BUCKET_OBJECTS_SQL = _NUMBERED_SQL + """,
j AS (SELECT coalesce(c.path, p.path) AS path, coalesce(c.snap, p.snap + 1) AS snap,
             c.generation, c.size_bytes, p.generation AS prev_gen
      FROM n c FULL OUTER JOIN n p ON c.path = p.path AND c.snap = p.snap + 1)
SELECT s.snapshot_at, j.path,
       CASE WHEN j.generation IS NULL THEN 'deleted' WHEN j.prev_gen IS NULL THEN 'added'
            ELSE 'updated' END AS change, j.generation, j.size_bytes
FROM j JOIN s USING (snap)
WHERE j.generation IS NULL OR j.prev_gen IS NULL OR j.generation <> j.prev_gen
"""

OBJECT_CHANGE_HISTORY_SQL = _NUMBERED_SQL + """,
v AS (SELECT path, generation, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
             count(*) AS snapshots, max(snap) AS last_snap,
             arg_min(size_bytes, snapshot_at) AS size_bytes, arg_min(updated_at, snapshot_at) AS updated_at
      FROM n GROUP BY path, generation)
SELECT v.path, v.generation, v.first_seen, v.last_seen, v.snapshots, v.size_bytes, v.updated_at,
       f.generation AS replaced_by
FROM v LEFT JOIN n f ON f.path = v.path AND f.snap = v.last_snap + 1
"""
