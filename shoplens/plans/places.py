"""Sales by place, payment method and seller, over the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import comma_amount, fold_city
from shoplens.operators.aggregates import sum_or_zero
from shoplens.plans.sales_tables import FACT_WITH_TS_CTE, MONEY_PLAIN_SQL


def city_sales_normalized(fact: DataFrame) -> DataFrame:
    """Lines, orders and customers per customer city after folding case, accents and spacing.

    Folding needs Unicode decomposition, which Spark lacks, so it runs in a pandas UDF over the
    distinct raw city names only; the resulting name map is joined back and all counting stays in Spark."""
    names = fact.select("customer_city").where(F.col("customer_city").isNotNull()).distinct()
    folded = names.select("customer_city", fold_city(F.col("customer_city")).alias("city"))
    mapping = folded.where(F.col("city") != "")
    return (fact.join(mapping, "customer_city")
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers")))


def payment_mix_by_state(fact: DataFrame) -> DataFrame:
    """Lines per (customer state, payment method) and their share within the state. The share
    window runs over the aggregated rows (one per state and method)."""
    counts = (fact.where(F.col("customer_state").isNotNull() & F.col("payment_type").isNotNull())
              .groupBy("customer_state", "payment_type")
              .agg(F.count(F.lit(1)).alias("lines")))
    state = Window.partitionBy("customer_state")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(state))


def state_to_state_flows(fact: DataFrame) -> DataFrame:
    """Lines and distinct orders between each seller state and customer state."""
    return (fact.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
            .groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"))
            .withColumn("same_state", F.col("seller_state") == F.col("customer_state")))


def installment_distribution(fact: DataFrame) -> DataFrame:
    """Payments (lines with quantity 1) per method and number of instalments, nulls as their own
    groups, with the mean decimal-comma amount."""
    return (fact.where(F.col("quantity") == 1)
            .groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.avg(comma_amount(F.col("payment")).cast("double")).alias("avg_amount")))


def seller_performance(fact: DataFrame) -> DataFrame:
    """Per seller: lines, orders, customers, decimal-comma revenue, mean order rating and the
    share of lines cancelled or unavailable."""
    cancelled = F.col("order_status").isin("canceled", "unavailable")
    return (fact.where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 sum_or_zero(comma_amount(F.col("price_MRP"))).cast("double").alias("revenue"),
                 F.avg("rating_x").alias("avg_rating"),
                 F.count_if(cancelled).alias("_cancelled"))
            .withColumn("cancel_share", F.col("_cancelled") / F.col("lines"))
            .drop("_cancelled"))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL for the same reports. City folding has no DuckDB equivalent of the Unicode
# decomposition, so it has no statement here.

PAYMENT_MIX_BY_STATE_SQL = FACT_WITH_TS_CTE + """
SELECT customer_state, payment_type, lines, lines / sum(lines) OVER (PARTITION BY customer_state) AS share
FROM (SELECT customer_state, payment_type, count(*) AS lines FROM fact
      WHERE customer_state IS NOT NULL AND payment_type IS NOT NULL GROUP BY 1, 2)
"""

STATE_TO_STATE_FLOWS_SQL = FACT_WITH_TS_CTE + """
SELECT seller_state, customer_state, count(*) AS lines, count(DISTINCT order_id) AS orders,
       seller_state = customer_state AS same_state
FROM fact WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1, 2
"""

INSTALLMENT_DISTRIBUTION_SQL = FACT_WITH_TS_CTE + f"""
SELECT payment_type, payment_installments, count(*) AS payments,
       avg(CAST({MONEY_PLAIN_SQL('payment', True)} AS DOUBLE)) AS avg_amount
FROM fact WHERE quantity = 1 GROUP BY 1, 2
"""

SELLER_PERFORMANCE_SQL = FACT_WITH_TS_CTE + f"""
SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum({MONEY_PLAIN_SQL('price_MRP', True)}), 0) AS DOUBLE) AS revenue,
       avg(rating_x) AS avg_rating,
       count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) / count(*) AS cancel_share
FROM fact WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

CITY_SALES_NORMALIZED_SQL = FACT_WITH_TS_CTE + """,
c AS (SELECT *, trim(regexp_replace(lower(strip_accents(customer_city)), '\\s+', ' ', 'g')) AS city
      FROM fact WHERE customer_city IS NOT NULL)
SELECT city, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM c WHERE city <> '' GROUP BY city
"""
