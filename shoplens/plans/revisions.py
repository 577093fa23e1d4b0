"""What changed when order files were corrected: figures, order statuses and single lines.

Nothing is rebuilt for each moment at which a file arrived. A file version is current during an
interval: from its arrival (loaded lines: from the first load) until the next version of its path.
So its lines count once, plus at the start and minus at the end, and sums over time do the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import null_tokens_to_null, order_ts
from shoplens.plans.landing_jobs import FIRST_LOAD
from shoplens.plans.sales_tables import repaired_status
from shoplens.schemas import ORDER_COLUMNS
from shoplens.session import written_table
from shoplens.sources.landing import parse_order_files, spread_files


def order_file_versions(landing: DataFrame) -> DataFrame:
    """Every landed '.csv' version once: ``path``, ``generation``, ``start`` (its arrival), ``end``
    (that of the path's next version, or null), ``number`` from 1 and ``previous``, the generation
    before. File bodies stay out, so a path with many versions is a short list."""
    versions = (landing.where(F.col("path").endswith(".csv"))
                .select("path", "arrived_at", "generation").dropDuplicates(["generation"]))
    in_order = Window.partitionBy("path").orderBy("arrived_at", "generation")
    return versions.select("path", "generation", F.col("arrived_at").alias("start"),
                           F.lead("arrived_at").over(in_order).alias("end"),
                           F.row_number().over(in_order).alias("number"),
                           F.lag("generation").over(in_order).alias("previous"))


def landed_order_lines(landing: DataFrame) -> DataFrame:
    """The lines of every landed '.csv' version, with its ``generation``."""
    files = landing.where(F.col("path").endswith(".csv")).select("path", "generation", "body")
    files = spread_files(files, "generation").dropDuplicates(["generation"])
    return parse_order_files(files, carry=("generation",)).drop("line_no")


def count_changes(order_lines: DataFrame, landing: DataFrame, keys: dict[str, Column],
                  first_load: dt.datetime = FIRST_LOAD) -> DataFrame:
    """How the number of current lines changed: ``keys``, ``at`` (a moment) and ``change``.

    ``keys`` are expressions over raw order lines. The versions are one short row per file, so
    they are broadcast and all lines stay in place until each task has counted its own."""
    versions = order_file_versions(landing)
    names = list(keys)
    columns = [c.alias(k) for k, c in keys.items()]
    load = F.lit(first_load).cast("timestamp")
    replaced = versions.where("number = 1").select(F.col("path").alias("src_file"),
                                                   F.col("start").alias("end"))
    loaded = (order_lines.join(F.broadcast(replaced), "src_file", "left")
              .select(*columns, load.alias("start"), "end"))
    landed = (landed_order_lines(landing)
              .join(F.broadcast(versions.select("generation", "start", "end")), "generation")
              .select(*columns, "start", "end"))
    # A version replaced at the moment of its arrival adds and takes away the same.
    ends = F.array(F.struct(F.greatest("start", load).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.greatest("end", load).alias("at"), F.lit(-1).alias("change")))
    ends = F.filter(ends, lambda x: (x["change"] > 0) | F.col("end").isNotNull())
    return (loaded.unionByName(landed).select(*names, F.inline(ends))
            .groupBy(*names, "at").agg(F.sum("change").alias("change")).where("change != 0"))


def monthly_sales_revisions(order_lines: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per month and moment at which its number of sales lines changed: ``month_end``,
    ``known_at``, the new ``line_count`` and the ``change``. A month's changes add up to its final
    count. Lines without an order id or a readable time belong to no month."""
    time = order_ts(null_tokens_to_null(F.col("timestamp")))
    sold = null_tokens_to_null(F.col("order_id")).isNotNull()
    month = F.when(sold, F.last_day(time.cast("date")))
    changes = count_changes(order_lines, landing, {"month_end": month}).where("month_end is not null")
    so_far = Window.partitionBy("month_end").orderBy("at")
    return changes.select("month_end", F.col("at").alias("known_at"),
                          F.sum("change").over(so_far).alias("line_count"), "change")


def order_status_history(order_lines: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per order and period in which it has current lines and its status stays the same:
    ``order_id``, ``valid_from``, ``valid_to`` (null while it lasts) and ``status``.

    An order's status is the most common one on its lines, on equal counts the smaller text, and
    null without any. An order that vanishes and returns starts a new period."""
    status = repaired_status(null_tokens_to_null(F.col("order_status")))
    changes = count_changes(order_lines, landing, {
        "order_id": null_tokens_to_null(F.col("order_id")), "status": status})
    of_order = Window.partitionBy("order_id")
    changes = written_table(
        changes.where("order_id is not null")
        .withColumn("once", F.min("at").over(of_order) == F.max("at").over(of_order)),
        "order-changes")

    # Most orders never change. The few others get their counts at each of their own moments.
    moving = changes.where("not once")
    moments = moving.select("order_id", F.col("at").alias("moment")).distinct()
    counts = (moments.join(moving, "order_id").where("at <= moment")
              .groupBy("order_id", F.col("moment").alias("at"), "status")
              .agg(F.sum("change").alias("n")))
    counts = changes.where("once").select("order_id", "at", "status", F.col("change").alias("n")) \
        .unionByName(counts)
    ranked = F.when((F.col("n") > 0) & F.col("status").isNotNull(),
                    F.struct((-F.col("n")).alias("rank"), "status"))
    states = counts.groupBy("order_id", "at").agg(F.min(ranked)["status"].alias("status"),
                                                  (F.sum("n") > 0).alias("present"))

    in_order = of_order.orderBy("at")
    state = F.struct("present", "status")
    periods = (states.withColumn("before", F.lag(state).over(in_order))
               .where(~state.eqNullSafe(F.col("before")))
               .withColumn("valid_to", F.lead("at").over(in_order)))
    return periods.where("present").select("order_id", F.col("at").alias("valid_from"), "valid_to",
                                           "status")


def landing_version_diff(order_lines: DataFrame, landing: DataFrame) -> DataFrame:
    """How each landed order file version differs from the one before: numbers of lines ``added``,
    ``removed``, ``changed`` and ``unchanged``, with ``previous_generation`` (null for the lines of
    the first load).

    Lines compare in all export columns, repeats counted. Of the lines without an equal partner,
    as many count as changed as both versions have of the same order and quantity."""
    versions = order_file_versions(landing)
    line = F.md5(F.to_json(F.struct(*ORDER_COLUMNS)))  # leaves nulls out, so they equal only nulls
    keys = ["order_id", "quantity", "line"]

    # Each version's lines count as new against the version before and as old against the next.
    # Versions are one short row per file: broadcast, they leave the lines in place.
    first = versions.where("number = 1").select(F.col("path").alias("src_file"), "generation")
    following = versions.where("previous is not null").select(
        F.col("previous").alias("generation"), F.col("generation").alias("next"))
    loaded = (order_lines.join(F.broadcast(first), "src_file")
              .select("generation", "order_id", "quantity", line.alias("line"),
                      F.lit(0).alias("new"), F.lit(1).alias("old")))
    uses = F.array(F.struct("generation", F.lit(1).alias("new"), F.lit(0).alias("old")),
                   F.struct(F.col("next").alias("generation"), F.lit(0).alias("new"),
                            F.lit(1).alias("old")))
    landed = (landed_order_lines(landing).join(F.broadcast(following), "generation", "left")
              .select("order_id", "quantity", line.alias("line"),
                      F.inline(F.filter(uses, lambda use: use["generation"].isNotNull()))))
    compared = loaded.unionByName(landed)

    equal = F.least("new", "old")
    counts = (compared.groupBy("generation", *keys).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
              .groupBy("generation", "order_id", "quantity")
              .agg(F.sum(equal).alias("unchanged"), F.sum(F.col("new") - equal).alias("new"),
                   F.sum(F.col("old") - equal).alias("old"))
              .withColumn("changed", F.least("new", "old"))
              .groupBy("generation").agg(
                  F.sum(F.col("new") - F.col("changed")).alias("added"),
                  F.sum(F.col("old") - F.col("changed")).alias("removed"),
                  F.sum("changed").alias("changed"), F.sum("unchanged").alias("unchanged")))
    was_loaded = order_lines.select(F.col("src_file").alias("path"), F.lit(True).alias("loaded")).distinct()
    return (versions.join(was_loaded, "path", "left").where("number > 1 or loaded")
            .join(counts, "generation", "left")
            .select("path", "generation", F.col("previous").alias("previous_generation"),
                    *[F.coalesce(c, F.lit(0)).alias(c)
                      for c in ("added", "removed", "changed", "unchanged")]))
