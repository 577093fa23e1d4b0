"""How the sales of a category answer to its prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import comma_amount
from shoplens.plans.sales_tables import FACT_WITH_TS_CTE, MONEY_PLAIN_SQL

# Lower bounds of the catalog's price bands, with their labels.
PRICE_BANDS = {0: "1 - 50", 50: "50 - 100", 100: "100 - 200", 200: "200 - 500",
               500: "500 - 2000", 2000: "> 2000"}


def price_band(price: Column) -> Column:
    band = F.lit(PRICE_BANDS[0])
    for bound, label in PRICE_BANDS.items():
        band = F.when(price >= bound, label).otherwise(band) if bound else band
    return F.when(price.isNotNull(), band)


def _mean_in_cents(total: Column, n: Column) -> Column:
    """``total`` / ``n`` to two decimals, halves away from zero, without an inexact step between.
    ``total`` has three decimals."""
    thousandths = (F.abs(total) * 1000).cast("decimal(38,0)")
    cents = F.call_function("div", 2 * thousandths + 10 * n, 20 * n)
    return (F.signum(total).cast("int") * cents / 100).cast("decimal(18,2)")


def category_price_elasticity(fact: DataFrame) -> DataFrame:
    """One row per order category, price band and month from the pair's first to its last month with
    lines: ``lines``, ``avg_price``, ``lines_change`` against the month before, and ``elasticity``.

    Elasticity is the slope of changes in log volume over changes in log price, one value per pair:
    -2 means that a price 1% higher goes with 2% fewer lines. Only neighbouring months that both have
    a positive price count; it is null with fewer than two of them or if all changed alike."""
    pair = ["product_category", "price_band"]
    price = comma_amount(F.col("price_MRP"))
    months = (fact.select("product_category", price.alias("price"),
                          F.trunc(F.col("order_ts").cast("date"), "month").alias("month"))
              .where("product_category is not null and price is not null and month is not null")
              .groupBy("product_category", price_band(F.col("price")).alias("price_band"), "month")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"))
              .withColumn("avg_price", _mean_in_cents(F.col("total"), F.col("lines"))))

    # Months are few per pair. The rows of one with its gaps make a short series.
    every_month = F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")))
    series = (months.groupBy(*pair).agg(every_month.alias("month"))
              .join(months.drop("total"), [*pair, "month"], "left")
              .fillna(0, ["lines"]))
    in_order = Window.partitionBy(*pair).orderBy("month")
    logs = {"lines": F.ln("lines"), "price": F.when(F.col("avg_price") > 0, F.ln("avg_price"))}
    for name, log in logs.items():
        log = F.when((F.col("lines") > 0) & (F.col("avg_price") > 0), log)
        series = series.withColumn(f"{name}_step", log - F.lag(log).over(in_order))
    of_pair = Window.partitionBy(*pair)
    alike = F.round("price_step", 12)
    varied = F.min(alike).over(of_pair) < F.max(alike).over(of_pair)
    slope = F.regr_slope("lines_step", "price_step").over(of_pair)
    return series.select(
        *pair, "month", "lines", "avg_price",
        (F.col("lines") - F.lag("lines").over(in_order)).alias("lines_change"),
        F.when(varied, slope).alias("elasticity"))


# DuckDB SQL for the same series.
PRICE_ELASTICITY_SQL = FACT_WITH_TS_CTE + f""",
l AS (SELECT product_category AS c, {MONEY_PLAIN_SQL('price_MRP', True)} AS p,
             CAST(date_trunc('month', order_ts) AS DATE) AS month FROM fact),
m AS (SELECT c, CASE WHEN p < 50 THEN '1 - 50' WHEN p < 100 THEN '50 - 100' WHEN p < 200 THEN '100 - 200'
                     WHEN p < 500 THEN '200 - 500' WHEN p < 2000 THEN '500 - 2000' ELSE '> 2000' END AS b,
             month, count(*) AS n, CAST(sum(p) * 1000 AS HUGEINT) AS t
      FROM l WHERE c IS NOT NULL AND p IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
r AS (SELECT c, b, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY c, b),
s AS (SELECT c, b, month, coalesce(n, 0) AS n, sign(t) * ((2 * abs(t) + 10 * n) // (20 * n)) / 100 AS p
      FROM r LEFT JOIN m USING (c, b, month)),
d AS (SELECT *, n - lag(n) OVER w AS change,
             CASE WHEN p > 0 AND lag(p) OVER w > 0 THEN ln(n) - ln(lag(n) OVER w) END AS dy,
             CASE WHEN p > 0 AND lag(p) OVER w > 0 THEN ln(p) - ln(lag(p) OVER w) END AS dx
      FROM s WINDOW w AS (PARTITION BY c, b ORDER BY month)),
e AS (SELECT c, b, CASE WHEN round(min(dx), 12) < round(max(dx), 12) THEN regr_slope(dy, dx) END AS slope
      FROM d GROUP BY c, b)
SELECT c, b, month, n, p, change, slope FROM d JOIN e USING (c, b)
"""
