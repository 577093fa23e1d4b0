"""Reconciliation of what was loaded with what the bucket holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.aggregates import global_value
from shoplens.plans.landing_jobs import FIRST_LOAD
from shoplens.sources.listings import object_kind


def audit_bucket_load(listings: DataFrame, order_lines: DataFrame, records: DataFrame,
                      landing: DataFrame, first_load: dt.datetime = FIRST_LOAD) -> DataFrame:
    """One row per order or product file that the last listing names or that was loaded by then.

    ``state`` is 'missing' (listed, never loaded), 'left_over' (loaded, no longer listed),
    'outdated' (another version is listed than the one loaded last) or 'current'. Files of the
    first load have no version number; they are outdated if the bucket's object is younger."""
    last = F.lit(global_value(listings, F.max(F.unix_micros("snapshot_at"))))
    listed = (listings.where(F.unix_micros("snapshot_at") == last)
              .select("path", "updated_at", F.col("generation").alias("listed_generation"))
              .dropDuplicates(["path"]))

    landed = (landing.where(F.unix_micros("arrived_at") <= last)
              .select("path", F.struct("arrived_at", "generation").alias("version")))
    loaded = (order_lines.select(F.col("src_file").alias("path"))
              .unionByName(records.select(F.col("src_file").alias("path")))
              .unionByName(landed, allowMissingColumns=True)
              .groupBy("path").agg(F.max("version")["generation"].alias("loaded_generation"))
              .withColumn("loaded", F.lit(True)))

    listed_now = F.col("listed_generation").isNotNull()
    differs = F.coalesce(F.col("listed_generation") != F.col("loaded_generation"),
                         F.col("updated_at") > F.lit(first_load).cast("timestamp"))
    state = (F.when(F.col("loaded").isNull(), "missing").when(~listed_now, "left_over")
             .when(differs, "outdated").otherwise("current"))
    return (listed.join(loaded, "path", "full")
            .where(object_kind(F.col("path")) != "other")
            .select("path", state.alias("state"), "listed_generation", "loaded_generation"))


# DuckDB SQL for the same result.
AUDIT_BUCKET_LOAD_SQL = """
WITH last AS (SELECT max(snapshot_at) AS t FROM object_listings),
l AS (SELECT DISTINCT path, generation, updated_at FROM object_listings
      WHERE snapshot_at = (SELECT t FROM last)),
f AS (SELECT path, arg_max(generation, (arrived_at, generation)) AS generation FROM landing_files
      WHERE arrived_at <= (SELECT t FROM last) GROUP BY path),
d AS (SELECT src_file AS path FROM order_lines UNION SELECT src_file FROM product_records
      UNION SELECT path FROM f)
SELECT path, CASE WHEN d.path IS NULL THEN 'missing' WHEN l.path IS NULL THEN 'left_over'
                  WHEN f.path IS NOT NULL AND f.generation <> l.generation THEN 'outdated'
                  WHEN f.path IS NULL AND l.updated_at > TIMESTAMPTZ '2019-01-01 07:30:00+00' THEN 'outdated'
                  ELSE 'current' END AS state,
       l.generation AS listed_generation, f.generation AS loaded_generation
FROM l FULL JOIN d USING (path) LEFT JOIN f USING (path)
WHERE regexp_matches(path, '^orders/.*\\.csv$') OR regexp_matches(path, '^products/.*\\.json$')
"""
