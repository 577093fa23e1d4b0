"""Reports that compare a seller or customer with its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.amounts import comma_amount
from shoplens.operators.aggregates import running_sum_by_key, sum_or_zero
from shoplens.session import written_table


def seller_monthly_trend(fact: DataFrame) -> DataFrame:
    """Lines, decimal-comma revenue and share of cancelled lines per seller and month, with the
    change of that share since the seller's previous month with lines. The window runs over the
    aggregated rows, at most one per seller and month."""
    cancelled = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    months = (fact.where(F.col("seller_id").isNotNull() & F.col("order_ts").isNotNull())
              .groupBy("seller_id", F.trunc("order_ts", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   sum_or_zero(comma_amount(F.col("price_MRP"))).cast("double").alias("revenue"),
                   (F.count_if(cancelled) / F.count(F.lit(1))).alias("cancel_share")))
    past = Window.partitionBy("seller_id").orderBy("month")
    return months.withColumn("cancel_share_change",
                             F.col("cancel_share") - F.lag("cancel_share").over(past))


def repeat_purchase_interval(typed: DataFrame) -> DataFrame:
    """Days between each customer's consecutive orders, and the customer's median gap.

    Orders are numbered per customer over range partitions and each is joined to the number
    before, so a guest account with very many orders is spread over tasks."""
    orders = (typed.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
              .groupBy("customer_id", "order_id").agg(F.min("order_ts").alias("order_ts"))
              .where(F.col("order_ts").isNotNull()).withColumn("_one", F.lit(1)))
    numbered = written_table(
        running_sum_by_key(orders, "customer_id", ["order_ts", "order_id"], "_one", "_n"),
        "numbered-orders")
    earlier = numbered.select("customer_id", (F.col("_n") + 1).alias("_n"),
                              F.col("order_id").alias("previous_order_id"),
                              F.col("order_ts").alias("_before"))
    gaps = numbered.join(earlier, ["customer_id", "_n"]).withColumn(
        "gap_days", F.datediff("order_ts", "_before"))
    medians = gaps.groupBy("customer_id").agg(F.median("gap_days").alias("median_gap_days"))
    return gaps.join(medians, "customer_id").select(
        "customer_id", "order_id", "order_ts", "previous_order_id", "gap_days", "median_gap_days")
