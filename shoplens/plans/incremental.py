"""Incremental refresh of the catalog and the sales fact as landed files arrive.

Each run applies only the file versions that are newer than those already applied, then
rebuilds only the fact rows they can touch: lines of replaced order files, and lines of products
whose catalog record may have changed (ids found in the old or new version of a replaced product
file). Everything else is carried over from the previous run's fact. The result equals a full
rebuild from the files present, whether the job runs once or after every arrival.

State lives under ``state_dir``: two ``LandedFileStore``s, the changes of each run, the catalog
and fact of each run (each in a new attempt folder, never overwritten), and a commit log written
last. A run that stops midway is finished by the next run from its saved changes, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.sales_tables import FACT_COLUMNS, build_fact, dedup_catalog
from shoplens.schemas import CATALOG_COLUMNS, ORDER_COLUMNS
from shoplens.session import new_attempt
from shoplens.sources.tables import read_file_versions
from shoplens.streaming.ingest import (
    ORDER_ROWS_SCHEMA,
    RECORD_ROWS_SCHEMA,
    parse_order_versions,
    parse_record_versions,
)
from shoplens.streaming.store import LandedFileStore


def _recorded_attempt(spark: SparkSession, table: str, commit: int) -> str | None:
    """The attempt recorded for ``commit`` in a log table of (commit, attempt) rows."""
    try:
        row = (spark.read.parquet(table).where(F.col("commit") == commit)
               .select("attempt").first())
    except AnalysisException:
        return None
    return None if row is None else row["attempt"]


def _last_commit(spark: SparkSession, state_dir: str) -> int:
    try:
        value = spark.read.parquet(f"{state_dir}/commits").agg(F.max("commit")).first()[0]
    except AnalysisException:
        return -1
    return -1 if value is None else int(value)


def _log(spark: SparkSession, table: str, commit: int, attempt: str) -> None:
    (spark.createDataFrame([(commit, attempt)], "commit int, attempt string")
     .write.mode("append").parquet(table))


def refresh_after_drops(spark: SparkSession, base_lines: DataFrame, base_records: DataFrame,
                        landing: DataFrame, state_dir: str) -> DataFrame:
    """Apply the landed versions not yet applied and return the refreshed fact table.

    A run that was stopped is finished first, with the versions it had saved; what landed since
    is then applied in the same call."""
    orders = LandedFileStore(spark, f"{state_dir}/orders")
    records = LandedFileStore(spark, f"{state_dir}/records")
    lines0 = base_lines.select(*ORDER_COLUMNS, "src_file")
    records0 = base_records.select(*CATALOG_COLUMNS, "src_file", "src_pos")
    last = _last_commit(spark, state_dir)
    n = last + 1
    saved = _recorded_attempt(spark, f"{state_dir}/changes_saved", n)
    resumed = saved is not None
    if not resumed:
        # Saved before the stores move, so a stop after this point can finish the run.
        saved = new_attempt()
        changes = f"{state_dir}/changes/commit={n}/attempt={saved}"
        orders.newer_versions(landing, ".csv").write.mode("errorifexists") \
            .parquet(f"{changes}/csv")
        records.newer_versions(landing, ".json").write.mode("errorifexists") \
            .parquet(f"{changes}/json")
        json_paths = spark.read.parquet(f"{changes}/json").select("path")
        (records.merged(records0, RECORD_ROWS_SCHEMA)
         .join(json_paths, F.col("src_file") == F.col("path"), "left_semi")
         .select("objectID").where(F.col("objectID").isNotNull()).distinct()
         .write.mode("errorifexists").parquet(f"{changes}/old_ids"))
        _log(spark, f"{state_dir}/changes_saved", n, saved)
    changes = f"{state_dir}/changes/commit={n}/attempt={saved}"

    new_csv = read_file_versions(spark, f"{changes}/csv")
    new_json = read_file_versions(spark, f"{changes}/json")
    if orders.last_commit() < n:
        orders.commit(n, new_csv, parse_order_versions)
    if records.last_commit() < n:
        records.commit(n, new_json, parse_record_versions)

    lines = orders.merged(lines0, ORDER_ROWS_SCHEMA)
    current_records = records.merged(records0, RECORD_ROWS_SCHEMA)
    if last < 0:
        catalog = dedup_catalog(current_records)
        fact = build_fact(lines, catalog, keep_source=True)
    else:
        prev = _recorded_attempt(spark, f"{state_dir}/commits", last)
        prev_catalog = spark.read.parquet(f"{state_dir}/catalog/commit={last}/attempt={prev}")
        prev_fact = spark.read.parquet(f"{state_dir}/fact/commit={last}/attempt={prev}")
        new_ids = (current_records.join(new_json.select("path"),
                                        F.col("src_file") == F.col("path"), "left_semi")
                   .select("objectID").where(F.col("objectID").isNotNull()))
        changed_ids = spark.read.parquet(f"{changes}/old_ids").unionByName(new_ids).distinct()
        changed_paths = new_csv.select(F.col("path").alias("src_file")).distinct()
        catalog = (prev_catalog.join(changed_ids, "objectID", "left_anti")
                   .unionByName(dedup_catalog(
                       current_records.join(changed_ids, "objectID", "left_semi"))))
        ids_as_product = changed_ids.select(F.col("objectID").alias("product_id"))
        keep = (prev_fact.join(changed_paths, "src_file", "left_anti")
                .join(ids_as_product, "product_id", "left_anti"))
        affected = (lines.join(changed_paths, "src_file", "left_semi")
                    .unionByName(lines.join(changed_paths, "src_file", "left_anti")
                                 .join(ids_as_product, "product_id", "left_semi")))
        fact = keep.unionByName(build_fact(affected, catalog, keep_source=True))

    attempt = new_attempt()
    catalog.write.mode("errorifexists").parquet(f"{state_dir}/catalog/commit={n}/attempt={attempt}")
    fact.write.mode("errorifexists").parquet(f"{state_dir}/fact/commit={n}/attempt={attempt}")
    _log(spark, f"{state_dir}/commits", n, attempt)
    if resumed:
        return refresh_after_drops(spark, base_lines, base_records, landing, state_dir)
    return (spark.read.parquet(f"{state_dir}/fact/commit={n}/attempt={attempt}")
            .select(*FACT_COLUMNS))
