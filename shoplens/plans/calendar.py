"""Time-based sales reports: per month, per day and per weekday and hour.

Line times come from the normalized timestamp text; lines whose time is unreadable are left
out of every time-based figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import comma_amount, order_ts
from shoplens.operators.aggregates import (
    global_running_sum,
    sum_or_zero,
    with_share,
    with_total,
)
from shoplens.operators.joins import keep_matching
from shoplens.plans.sales_tables import (
    with_order_time,
    FACT_WITH_TS_CTE,
    MONEY_PLAIN_SQL,
    RAW_ORDER_TS_SQL,
    TYPED_WITH_TS_CTE,
)

STATUS_COLUMNS = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing"]


def _timed(df: DataFrame) -> DataFrame:
    return with_order_time(df)


def _month(col: str = "order_ts"):
    return F.trunc(F.col(col).cast("date"), "month")


def category_monthly_sales(fact: DataFrame) -> DataFrame:
    """Lines, quantity and decimal-comma revenue per order category and month."""
    return (_timed(fact).groupBy("product_category", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_or_zero("quantity").cast("bigint").alias("total_quantity"),
                 sum_or_zero(comma_amount(F.col("price_MRP"))).cast("double").alias("revenue"))
            .where(F.col("product_category").isNotNull() & F.col("month").isNotNull()))


def average_order_value_by_month(typed: DataFrame) -> DataFrame:
    """Orders and average order value per month of the order's earliest line."""
    first_item = F.when(F.col("quantity") == 1, comma_amount(F.col("payment")))
    orders = (_timed(typed).where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.min("order_ts").alias("order_ts"), sum_or_zero(first_item).alias("value"))
              .where(F.col("order_ts").isNotNull()))
    return (orders.groupBy(_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("_total"))
            .select("month", "orders", F.col("_total").cast("double").alias("total_value"),
                    (F.col("_total") / F.col("orders")).cast("double").alias("avg_order_value")))


def basket_size_distribution(typed: DataFrame) -> DataFrame:
    """How many orders hold 0, 1, 2, ... distinct item numbers, with their share of orders."""
    per_order = (typed.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count_distinct("quantity").cast("int").alias("items")))
    counts = per_order.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    return with_share(counts, "orders", "share", bounded=True)


def rolling_category_sales(fact: DataFrame) -> DataFrame:
    """Daily lines per category with the total of that day and the 29 days before it.

    The window runs over daily aggregates (at most one row per category and day), so its
    partitions stay small whatever the line volume."""
    daily = (_timed(fact)
             .groupBy("product_category", F.col("order_ts").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("daily_lines"))
             .where(F.col("product_category").isNotNull() & F.col("day").isNotNull()))
    trailing = (Window.partitionBy("product_category")
                .orderBy(F.unix_date("day")).rangeBetween(-29, 0))
    return daily.withColumn("rolling_30d_lines", F.sum("daily_lines").over(trailing))


def product_rank_in_category(fact: DataFrame) -> DataFrame:
    """Every product ranked within each order category by quantity (equal totals share a rank)."""
    totals = (fact.where(F.col("product_category").isNotNull())
              .groupBy("product_category", "product_id")
              .agg(sum_or_zero("quantity").cast("bigint").alias("total_quantity")))
    by_total = Window.partitionBy("product_category").orderBy(F.desc("total_quantity"))
    return totals.withColumn("rank", F.rank().over(by_total).cast("int"))


def top_products_per_month(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the most lines in each month. ``row_number() <= k`` plans as a
    group limit applied before the shuffle, so a busy month sends k rows per task."""
    counts = (_timed(fact).groupBy(_month().alias("month"), "product_id")
              .agg(F.count(F.lit(1)).alias("lines"))
              .where(F.col("month").isNotNull()))
    pos = Window.partitionBy("month").orderBy(F.desc("lines"), F.asc("product_id"))
    return (counts.withColumn("position", F.row_number().over(pos).cast("int"))
            .where(F.col("position") <= k)
            .select("month", "position", "product_id", "lines"))


def pareto_product_classes(lines: DataFrame, known: DataFrame) -> DataFrame:
    """ABC classes of the ``known`` products (by objectID) by revenue: 'A' while the products ahead hold under 80% of revenue, 'B'
    under 95%, else 'C'. Sums are exact decimals; the running total is computed over range
    partitions, never in one task."""
    revenue = keep_matching(
        lines.groupBy("product_id").agg(sum_or_zero(comma_amount(F.col("price_MRP"))).alias("_rev")),
        known, "product_id", "objectID")
    order = [F.desc("_rev"), F.asc("product_id")]
    running = global_running_sum(revenue, "_rev", order, "_cum")
    joined = with_total(running, "_rev")
    total_d = F.col("_total").cast("double")
    before = F.try_divide((F.col("_cum") - F.col("_rev")).cast("double"), total_d)
    share = F.try_divide(F.col("_cum").cast("double"), total_d)
    cls = (F.when(F.col("_total") == 0, F.lit("C"))
           .when(before < 0.8, F.lit("A")).when(before < 0.95, F.lit("B")).otherwise(F.lit("C")))
    return joined.select("product_id", F.col("_rev").cast("double").alias("revenue"),
                         share.alias("cumulative_share"), cls.alias("class"))


def status_by_month(fact: DataFrame) -> DataFrame:
    """Monthly line counts per order status, one column per known status plus ``other``."""
    status = F.col("order_status")
    counts = [F.count_if(status == F.lit(s)).alias(s) for s in STATUS_COLUMNS]
    other = F.count_if(status.isNull() | ~status.isin(STATUS_COLUMNS)).alias("other")
    return (_timed(fact).groupBy(_month().alias("month")).agg(*counts, other)
            .where(F.col("month").isNotNull()))


def weekday_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Lines and distinct orders for each of the 168 (weekday 1 = Monday, hour) cells."""
    # Lines without a time group under null keys, which match no cell of the grid.
    counts = (_timed(fact).groupBy((F.weekday("order_ts") + 1).cast("int").alias("weekday"),
                           F.hour("order_ts").cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_distinct("order_id").alias("orders")))
    spark = fact.sparkSession
    cells = spark.range(168).select((F.col("id") / 24).cast("int").alias("_d"),
                                    (F.col("id") % 24).cast("int").alias("hour"))
    cells = cells.select((F.col("_d") + 1).alias("weekday"), "hour")
    return (cells.join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


FOLDER_PATTERN = r"^orders/([0-9]{4})/([0-9]{1,2})/"


def late_order_lines(lines: DataFrame) -> DataFrame:
    """Per order file, the lines whose order time falls in a month before the file's folder
    month, with the earliest such time and the largest lag in months."""
    ts = order_ts(F.col("timestamp"))
    fy = F.regexp_extract("src_file", FOLDER_PATTERN, 1)
    fm = F.regexp_extract("src_file", FOLDER_PATTERN, 2)
    folder_index = F.when(F.col("src_file").rlike(FOLDER_PATTERN),
                          fy.try_cast("int") * 12 + fm.try_cast("int"))
    rows = lines.select("src_file", ts.alias("order_ts"), folder_index.alias("_folder"))
    lag = F.col("_folder") - (F.year("order_ts") * 12 + F.month("order_ts"))
    rows = rows.withColumn("_lag", lag).withColumn("_late", F.col("_lag") > 0)
    return (rows.groupBy("src_file")
            .agg(F.count_if("_late").alias("late_lines"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min(F.when(F.col("_late"), F.col("order_ts"))).alias("earliest_order_ts"),
                 F.max(F.when(F.col("_late"), F.col("_lag"))).cast("int").alias("max_lag_months"))
            .where(F.col("late_lines") > 0))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL for the same reports.

CATEGORY_MONTHLY_SALES_SQL = FACT_WITH_TS_CTE + f"""
SELECT product_category, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum({MONEY_PLAIN_SQL('price_MRP', True)}), 0) AS DOUBLE) AS revenue
FROM fact WHERE product_category IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = TYPED_WITH_TS_CTE + f""",
o AS (SELECT order_id, min(order_ts) AS ts,
             coalesce(sum(CASE WHEN quantity = 1 THEN {MONEY_PLAIN_SQL('payment', True)} END), 0) AS v
      FROM typed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS orders,
       CAST(sum(v) AS DOUBLE) AS total_value, CAST(sum(v) AS DOUBLE) / count(*) AS avg_order_value
FROM o WHERE ts IS NOT NULL GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = TYPED_WITH_TS_CTE + """,
o AS (SELECT order_id, CAST(count(DISTINCT quantity) AS INTEGER) AS items FROM typed
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT items, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share FROM o GROUP BY items
"""

ROLLING_CATEGORY_SALES_SQL = FACT_WITH_TS_CTE + """,
d AS (SELECT product_category, CAST(order_ts AS DATE) AS day, count(*) AS daily_lines FROM fact
      WHERE product_category IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2)
SELECT a.product_category, a.day, a.daily_lines,
       (SELECT sum(b.daily_lines) FROM d b WHERE b.product_category = a.product_category
          AND b.day BETWEEN a.day - 29 AND a.day) AS rolling_30d_lines
FROM d a
"""

PRODUCT_RANK_IN_CATEGORY_SQL = FACT_WITH_TS_CTE + """
SELECT product_category, product_id, total_quantity,
       CAST(rank() OVER (PARTITION BY product_category ORDER BY total_quantity DESC) AS INTEGER) AS rank
FROM (SELECT product_category, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
      FROM fact WHERE product_category IS NOT NULL GROUP BY 1, 2)
"""

TOP_PRODUCTS_PER_MONTH_SQL = FACT_WITH_TS_CTE + """
SELECT month, position, product_id, lines FROM (
  SELECT month, product_id, lines, CAST(row_number() OVER (PARTITION BY month
         ORDER BY lines DESC, product_id) AS INTEGER) AS position
  FROM (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, product_id, count(*) AS lines
        FROM fact WHERE order_ts IS NOT NULL GROUP BY 1, 2))
WHERE position <= 3
"""

PARETO_PRODUCT_CLASSES_SQL = FACT_WITH_TS_CTE + f""",
r AS (SELECT product_id, coalesce(sum({MONEY_PLAIN_SQL('price_MRP', True)}), 0) AS rev
      FROM fact GROUP BY product_id),
c AS (SELECT product_id, rev, sum(rev) OVER (ORDER BY rev DESC, product_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(rev) OVER () AS total FROM r)
SELECT product_id, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN CAST(cum - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(cum - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM c
"""

STATUS_BY_MONTH_SQL = FACT_WITH_TS_CTE + """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month,
""" + ",\n".join(f"  count(*) FILTER (WHERE order_status = '{s}') AS {s}" for s in STATUS_COLUMNS) + """,
  count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN (""" + ", ".join(
    f"'{s}'" for s in STATUS_COLUMNS) + """)) AS other
FROM fact WHERE order_ts IS NOT NULL GROUP BY 1
"""

WEEKDAY_HOUR_HEATMAP_SQL = FACT_WITH_TS_CTE + """,
g AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
      FROM range(1, 8) t(w), range(0, 24) u(h)),
c AS (SELECT CAST(isodow(order_ts) AS INTEGER) AS weekday, CAST(hour(order_ts) AS INTEGER) AS hour,
             count(*) AS lines, count(DISTINCT order_id) AS orders
      FROM fact WHERE order_ts IS NOT NULL GROUP BY 1, 2)
SELECT g.weekday, g.hour, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(c.orders, 0) AS BIGINT) AS orders
FROM g LEFT JOIN c USING (weekday, hour)
"""

LATE_ORDER_LINES_SQL = """
WITH t AS (
  SELECT src_file, {TS} AS order_ts,
         CASE WHEN regexp_matches(src_file, '^orders/([0-9]{4})/([0-9]{1,2})/')
              THEN CAST(regexp_extract(src_file, '^orders/([0-9]{4})/([0-9]{1,2})/', 1) AS INTEGER) * 12
                 + CAST(regexp_extract(src_file, '^orders/([0-9]{4})/([0-9]{1,2})/', 2) AS INTEGER)
         END AS folder
  FROM order_lines),
l AS (SELECT *, folder - (year(order_ts) * 12 + month(order_ts)) AS lag FROM t)
SELECT src_file, count(*) FILTER (WHERE lag > 0) AS late_lines, count(*) AS lines,
       min(order_ts) FILTER (WHERE lag > 0) AS earliest_order_ts,
       CAST(max(lag) FILTER (WHERE lag > 0) AS INTEGER) AS max_lag_months
FROM l GROUP BY src_file HAVING count(*) FILTER (WHERE lag > 0) > 0
""".replace("{TS}", RAW_ORDER_TS_SQL)
