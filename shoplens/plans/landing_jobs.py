"""Merging landed files into the loaded tables: late and corrected order files, product drops,
arrival alerts and the history of catalog records."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.aggregates import union_by_name
from shoplens.operators.joins import drop_matching
from shoplens.plans.sales_tables import dedup_catalog
from shoplens.schemas import CATALOG_COLUMNS, ORDER_COLUMNS
from shoplens.session import new_attempt
from shoplens.sources.landing import latest_versions, parse_order_files, parse_product_files

# The moment of the first load: the bucket as the loaded tables saw it.
FIRST_LOAD = dt.datetime(2019, 1, 1, 7, 30, tzinfo=dt.timezone.utc)

ORDER_PATH_PATTERN = r"^orders/([0-9]{4})/([0-9]{1,2})/[^/]+\.csv$"


def current_order_lines(order_lines: DataFrame, landing: DataFrame) -> DataFrame:
    """The loaded order lines with every landed '.csv' path replaced as a whole by its latest
    version (an empty or header-only version removes the path's rows).

    The paths are one short text per file, so they are broadcast and the loaded lines stay in
    place."""
    latest = latest_versions(landing, ".csv")
    kept = drop_matching(order_lines, F.broadcast(latest.select("path")), "src_file", "path")
    landed = parse_order_files(latest).drop("line_no")
    return union_by_name(kept.select(*ORDER_COLUMNS, "src_file"), landed)


def current_product_records(records: DataFrame, landing: DataFrame) -> DataFrame:
    """The loaded product records with every landed '.json' path replaced by the records of its
    latest version (none if that version is malformed)."""
    latest = latest_versions(landing, ".json")
    kept = drop_matching(records, latest.select("path"), "src_file", "path")
    landed = parse_product_files(latest).drop("extra_fields")
    return union_by_name(kept.select(*CATALOG_COLUMNS, "src_file", "src_pos"), landed)


def refresh_catalog_from_drops(records: DataFrame, landing: DataFrame) -> DataFrame:
    """The catalog over the current records: first record per objectID by (path, position)."""
    return dedup_catalog(current_product_records(records, landing))


def late_file_alerts(order_lines: DataFrame, landing: DataFrame) -> DataFrame:
    """One alert per landed version of an order file: its folder month, how many days after
    that month it arrived (UTC), and whether it rewrote a loaded or earlier-landed file."""
    files = landing.where(F.col("path").rlike(ORDER_PATH_PATTERN)).dropDuplicates(["generation"])
    year = F.regexp_extract("path", ORDER_PATH_PATTERN, 1).cast("int")
    month = F.regexp_extract("path", ORDER_PATH_PATTERN, 2).cast("int")
    folder = F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
    arrived_day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    earlier = Window.partitionBy("path").orderBy("arrived_at", "generation")
    loaded = order_lines.select(F.col("src_file").alias("path")).distinct() \
        .withColumn("_loaded", F.lit(True))
    return (files.select("path", "generation", "arrived_at", folder.alias("folder_month"))
            .withColumn("lag_days",
                        F.date_diff(arrived_day, F.add_months("folder_month", 1)).cast("int"))
            .withColumn("_n", F.row_number().over(earlier))
            .join(loaded, "path", "left")
            .withColumn("is_rewrite", F.coalesce("_loaded", F.lit(False)) | (F.col("_n") > 1))
            .select("path", "generation", "arrived_at", "folder_month", "lag_days", "is_rewrite"))


def emit_new_alerts(order_lines: DataFrame, landing: DataFrame, log_dir: str) -> DataFrame:
    """Append to the alert log at ``log_dir`` the alerts whose generation it does not hold yet
    and return the whole log. Alerts are keyed by generation, so a rerun or a restart after a
    stop emits nothing twice."""
    spark = landing.sparkSession
    alerts = late_file_alerts(order_lines, landing)
    try:
        seen = spark.read.parquet(log_dir).select("generation")
        fresh = alerts.join(seen, "generation", "left_anti")
    except AnalysisException:
        fresh = alerts
    fresh.select(*alerts.columns).write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir)


def _record_intervals(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Per objectID and file version, the record that version would keep for the id (smallest
    position) with the interval [start, end) during which that version is the path's current
    one. Loaded records start at the first load; a landed version starts at its arrival; each
    ends when the next version of its path arrives."""
    versions = (landing.where(F.col("path").endswith(".json"))
                .dropDuplicates(["generation"])
                .select("path", "arrived_at", "generation", "body"))
    by_path = Window.partitionBy("path").orderBy("arrived_at", "generation")
    versions = versions.withColumn("_end", F.lead("arrived_at").over(by_path))
    first_arrival = versions.groupBy("path").agg(F.min("arrived_at").alias("_end"))

    loaded = (records.where(F.col("objectID").isNotNull())
              .join(first_arrival, records["src_file"] == first_arrival["path"], "left")
              .select(*CATALOG_COLUMNS, "src_file", "src_pos",
                      F.lit(FIRST_LOAD).cast("timestamp").alias("_start"), "_end"))
    bounds = versions.select(F.col("path").alias("src_file"), F.col("generation").alias("_gen"),
                             F.col("arrived_at").alias("_start"), "_end")
    # Each version is parsed on its own, keyed by generation, then given its interval.
    landed = (parse_product_files(versions.withColumnRenamed("generation", "_gen"),
                                  carry=("_gen",))
              .where(F.col("objectID").isNotNull())
              .join(bounds, ["src_file", "_gen"])
              .drop("_gen"))
    cands = loaded.unionByName(landed.select(*CATALOG_COLUMNS, "src_file", "src_pos",
                                             "_start", "_end"))
    record = F.struct(*[F.col(c) for c in CATALOG_COLUMNS])
    return (cands.groupBy("objectID", "src_file", "_start", "_end")
            .agg(F.min_by(record, F.col("src_pos")).alias("_rec"),
                 F.min("src_pos").alias("src_pos")))


def catalog_history_scd2(records: DataFrame, landing: DataFrame,
                         first_load: dt.datetime = FIRST_LOAD,
                         only_ids: DataFrame | None = None) -> DataFrame:
    """Validity periods of each objectID's kept catalog record as product files are replaced.

    The kept record of an id can only change when one of its candidate records starts or ends,
    so it is evaluated only at those moments (per id, not over the whole catalog), and runs of
    equal records are merged into periods (gaps and islands with ``lag`` and ``lead`` over the
    id's few change points). ``only_ids`` (a one-column frame of objectIDs) limits the work to
    those ids."""
    cands = _record_intervals(records, landing)
    if only_ids is not None:
        cands = cands.join(only_ids.select("objectID").distinct(), "objectID", "left_semi")
    start = F.greatest(F.col("_start"), F.lit(first_load).cast("timestamp"))
    points = (cands.select("objectID", start.alias("at"))
              .unionByName(cands.where(F.col("_end").isNotNull()
                                       & (F.col("_end") > F.lit(first_load)))
                           .select("objectID", F.col("_end").alias("at")))
              .distinct())
    active = (F.col("c._start") <= F.col("p.at")) & (
        F.col("c._end").isNull() | (F.col("p.at") < F.col("c._end")))
    kept = (points.alias("p")
            .join(cands.alias("c"), (F.col("p.objectID") == F.col("c.objectID")) & active, "left")
            .groupBy(F.col("p.objectID").alias("objectID"), F.col("p.at").alias("at"))
            .agg(F.min_by(F.col("c._rec"), F.struct(F.col("c.src_file"), F.col("c.src_pos")))
                 .alias("_rec")))
    by_time = Window.partitionBy("objectID").orderBy("at")
    text = F.to_json("_rec")
    changes = (kept.withColumn("_text", text)
               .withColumn("_prev", F.lag("_text").over(by_time))
               .withColumn("_first", F.row_number().over(by_time) == 1)
               .where(F.col("_first") | ~F.col("_text").eqNullSafe(F.col("_prev"))))
    periods = changes.withColumn("valid_to", F.lead("at").over(by_time))
    return (periods.where(F.col("_rec").isNotNull())
            .select("objectID", F.col("at").alias("valid_from"), "valid_to",
                    F.col("_rec.name").alias("name"), F.col("_rec.price").alias("price"),
                    F.col("_rec.rating").alias("rating"),
                    F.col("_rec.free_shipping").alias("free_shipping")))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL for the arrival alerts.

LATE_FILE_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT path, generation, arrived_at FROM landing_files
           WHERE regexp_matches(path, '^orders/([0-9]{4})/([0-9]{1,2})/[^/]+\\.csv$')),
g AS (SELECT *, make_date(CAST(regexp_extract(path, '^orders/([0-9]{4})/([0-9]{1,2})/', 1) AS INTEGER),
                          CAST(regexp_extract(path, '^orders/([0-9]{4})/([0-9]{1,2})/', 2) AS INTEGER), 1) AS folder_month,
             row_number() OVER (PARTITION BY path ORDER BY arrived_at, generation) AS n
      FROM f)
SELECT path, generation, arrived_at, folder_month,
       CAST(date_diff('day', folder_month + INTERVAL 1 MONTH,
                      CAST(timezone('UTC', arrived_at) AS DATE)) AS INTEGER) AS lag_days,
       (n > 1 OR path IN (SELECT src_file FROM order_lines)) AS is_rewrite
FROM g
"""


def update_catalog_history(records: DataFrame, landing: DataFrame, state_dir: str,
                           first_load: dt.datetime = FIRST_LOAD) -> DataFrame:
    """Keep the catalog history table under ``state_dir`` current as product files land.

    Each run handles only product file versions not handled before: the ids found in any
    version of a touched file (old or new) get their periods rebuilt, the periods of every
    other id are carried over unchanged. The history is written per run and the run is logged
    last, so a stopped run is simply repeated. A run may find no product files at all."""
    spark = landing.sparkSession
    json_versions = (landing.where(F.col("path").endswith(".json"))
                     .select("path", "generation").dropDuplicates(["generation"]))
    try:
        runs = spark.read.parquet(f"{state_dir}/runs")
        last = runs.orderBy(F.desc("run")).first()
    except AnalysisException:
        last = None
    run = 0 if last is None else last["run"] + 1
    if last is None:
        fresh = json_versions
        history = catalog_history_scd2(records, landing, first_load)
    else:
        done = spark.read.parquet(f"{state_dir}/handled").join(runs, ["run", "attempt"], "left_semi")
        fresh = json_versions.join(done, "generation", "left_anti")
        touched = fresh.select("path").distinct()
        all_records = union_by_name(
            records.select("objectID", "src_file"),
            parse_product_files(landing.where(F.col("path").endswith(".json"))
                                .dropDuplicates(["generation"]))
            .select("objectID", "src_file"))
        ids = (all_records.join(touched, F.col("src_file") == F.col("path"), "left_semi")
               .select("objectID").where(F.col("objectID").isNotNull()).distinct())
        previous = spark.read.parquet(f"{state_dir}/history/run={last['run']}"
                                      f"/attempt={last['attempt']}")
        history = union_by_name(previous.join(ids, "objectID", "left_anti"),
                                catalog_history_scd2(records, landing, first_load, ids))
    attempt = new_attempt()
    folder = f"{state_dir}/history/run={run}/attempt={attempt}"
    history.write.mode("errorifexists").parquet(folder)
    (fresh.select("generation").withColumn("run", F.lit(run))
     .withColumn("attempt", F.lit(attempt))
     .write.mode("append").parquet(f"{state_dir}/handled"))
    # Logged last: a run stopped before this line is repeated as a new attempt.
    (spark.createDataFrame([(run, attempt)], "run int, attempt string")
     .write.mode("append").parquet(f"{state_dir}/runs"))
    return spark.read.parquet(folder)
