"""Labels that the export wrote backwards, found because their mirror image is more common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.sales_tables import TYPED_ORDER_LINES_SQL

# Columns to check, and the city column within which a column's texts are judged: real states may
# mirror each other, but not in the same city.
LABELS = {"product_category": None, "order_status": None, "customer_state": "customer_city",
          "seller_state": "seller_city"}


def find_reversed_labels(typed: DataFrame) -> DataFrame:
    """One row per reversed text: ``column_name``, ``city`` (for states), ``value``, ``repaired``
    and ``lines``. A text is reversed if more lines hold its characters in reverse order, in the
    same column (and city). Lines are counted first; only distinct texts are compared."""
    labels = [F.struct(F.lit(column).alias("column_name"),
                       (F.col(city) if city else F.lit("")).alias("city"),
                       F.col(column).alias("value")) for column, city in LABELS.items()]
    counts = (typed.select(F.inline(F.array(*labels)))
              .where("value is not null and city is not null")
              .groupBy("column_name", "city", "value").agg(F.count(F.lit(1)).alias("lines")))
    mirrored = counts.select("column_name", "city", F.reverse("value").alias("value"),
                             F.col("value").alias("repaired"), F.col("lines").alias("others"))
    no_city = F.col("column_name").isin([c for c, city in LABELS.items() if city is None])
    return (counts.join(mirrored, ["column_name", "city", "value"])
            .where("others > lines")
            .select("column_name", F.when(~no_city, F.col("city")).alias("city"), "value",
                    "repaired", "lines"))


def repair_labels(typed: DataFrame, repairs: DataFrame) -> DataFrame:
    """All order lines, with every text that ``repairs`` lists turned round. Each text has at most
    one repair, so no line is repeated."""
    for column, city in LABELS.items():
        found = repairs.where(F.col("column_name") == column).select(
            F.col("value").alias("_value"), F.col("repaired").alias("_repaired"),
            F.col("city").alias("_city"))
        same = F.col(column) == F.col("_value")
        if city:
            same &= F.col(city) == F.col("_city")
        typed = (typed.join(found, same, "left")
                 .withColumn(column, F.coalesce("_repaired", column))
                 .drop("_value", "_repaired", "_city"))
    return typed


# DuckDB SQL for the reversed texts.
REVERSED_LABELS_SQL = f"""
WITH t AS ({TYPED_ORDER_LINES_SQL}),
v AS (SELECT 'product_category' AS column_name, '' AS city, product_category AS value FROM t
      UNION ALL SELECT 'order_status', '', order_status FROM t
      UNION ALL SELECT 'customer_state', customer_city, customer_state FROM t
      UNION ALL SELECT 'seller_state', seller_city, seller_state FROM t),
c AS (SELECT column_name, city, value, count(*) AS lines FROM v
      WHERE value IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT a.column_name, CASE WHEN a.column_name LIKE '%state' THEN a.city END AS city, a.value,
       b.value AS repaired, a.lines
FROM c a JOIN c b ON a.column_name = b.column_name AND a.city = b.city AND b.value = reverse(a.value)
WHERE b.lines > a.lines
"""
