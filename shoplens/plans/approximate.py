"""Approximate figures that stay cheap over the whole history: sketches instead of exact
distinct sets and sorted value lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import comma_amount
from shoplens.plans.sales_tables import with_order_time
from shoplens.operators.aggregates import with_total


def approx_monthly_customers(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month from a HyperLogLog++ sketch (relative standard deviation
    ``rsd``); sketches are merged across tasks, never the customer ids themselves."""
    rows = with_order_time(typed)
    return (rows.groupBy(F.trunc(F.col("order_ts").cast("date"), "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("customers_estimate"),
                 F.count("customer_id").alias("_with_customer"))
            .where(F.col("month").isNotNull() & (F.col("_with_customer") > 0))
            .drop("_with_customer"))


def approx_top_products(typed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the lines with a product id, with line counts.

    Counting per product with map-side partial aggregation sends one row per product and task
    to the shuffle, which is already as cheap as a frequency sketch and exact; the cut against
    the total is a broadcast of one row."""
    rows = typed.where(F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return (with_total(counts, "_n")
            .where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select("product_id", F.col("_n").cast("double").alias("est_lines")))


def approx_payment_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile decimal-comma payment per method (lines with quantity 1
    carry each payment once), from mergeable quantile summaries with rank error about
    1 / ``accuracy``."""
    amount = comma_amount(F.col("payment")).cast("double")
    rows = (typed.where((F.col("quantity") == 1) & F.col("payment_type").isNotNull())
            .select("payment_type", amount.alias("amount"))
            .where(F.col("amount").isNotNull()))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
            .select("payment_type", "payments", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
