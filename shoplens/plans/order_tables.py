"""The flat order export undone: orders, their items and their payments as tables of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import comma_amount
from shoplens.operators.aggregates import sum_or_zero
from shoplens.plans.publishing import current_folder, publish
from shoplens.plans.sales_tables import MONEY_PLAIN_SQL, TYPED_ORDER_LINES_SQL

ITEM_COLUMNS = ["quantity", "product_id", "seller_id", "price_MRP"]
PAYMENT_COLUMNS = ["payment_type", "payment_installments", "payment"]


def order_items(typed: DataFrame) -> DataFrame:
    """One row per item: the export repeats it on a line for each payment of the order."""
    items = typed.where("order_id is not null").select("order_id", *ITEM_COLUMNS).distinct()
    return items.withColumn("value", comma_amount(F.col("price_MRP")))


def order_payments(typed: DataFrame) -> DataFrame:
    """One row per payment: the export repeats it for each item, so the first item's lines hold
    each payment once. Identical payments, such as two equal vouchers, are separate."""
    lines = typed.where("order_id is not null and quantity = 1")
    return lines.select("order_id", *PAYMENT_COLUMNS, comma_amount(F.col("payment")).alias("value"))


def order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order how many ``items`` and ``payments`` it has, what they come to (``items_value`` and
    ``paid``) and the ``difference``. Sums are exact decimals, converted to double last; amounts
    that are missing or unreadable add nothing."""
    amounts = items.select("order_id", F.col("value").alias("price"), F.lit(1).alias("item")) \
        .unionByName(payments.select("order_id", F.col("value").alias("payment"),
                                     F.lit(1).alias("paid")), allowMissingColumns=True)
    sums = amounts.groupBy("order_id").agg(
        F.count("item").alias("items"), F.count("paid").alias("payments"),
        sum_or_zero("price").alias("items_value"), sum_or_zero("payment").alias("paid"))
    return sums.select("order_id", "items", "payments", F.col("items_value").cast("double").alias("items_value"),
                       F.col("paid").cast("double").alias("paid"),
                       (F.col("paid") - F.col("items_value")).cast("double").alias("difference"))


def split_order_tables(spark: SparkSession, typed: DataFrame, out_root: str) -> DataFrame:
    """Write the items, payments and orders tables, publish them together and return the orders.
    Orders are summed from the two written tables."""
    def write(folder: str) -> None:
        order_items(typed).write.parquet(f"{folder}/items")
        order_payments(typed).write.parquet(f"{folder}/payments")
        order_balances(spark.read.parquet(f"{folder}/items"), spark.read.parquet(f"{folder}/payments")) \
            .write.parquet(f"{folder}/orders")

    publish(spark, out_root, write)
    return spark.read.parquet(f"{current_folder(spark, out_root)}/orders")


# DuckDB SQL for the orders table.
ORDER_BALANCES_SQL = f"""
WITH typed AS ({TYPED_ORDER_LINES_SQL})
SELECT order_id, items, payments, CAST(v AS DOUBLE) AS items_value, CAST(p AS DOUBLE) AS paid,
       CAST(p - v AS DOUBLE) AS difference
FROM (SELECT order_id, count(*) AS items, coalesce(sum({MONEY_PLAIN_SQL('price_MRP', True)}), 0) AS v
      FROM (SELECT DISTINCT order_id, quantity, product_id, seller_id, price_MRP FROM typed
            WHERE order_id IS NOT NULL) GROUP BY order_id)
JOIN (SELECT order_id, count(*) FILTER (quantity = 1) AS payments,
             coalesce(sum({MONEY_PLAIN_SQL('payment', True)}) FILTER (quantity = 1), 0) AS p
      FROM typed WHERE order_id IS NOT NULL GROUP BY order_id) USING (order_id)
"""
