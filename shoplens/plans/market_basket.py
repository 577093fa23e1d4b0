"""Products bought together: an order's basket is the set of distinct product ids on its lines
(null tokens read as missing)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import null_tokens_to_null
from shoplens.operators import baskets
from shoplens.operators.aggregates import global_value

_TOKENS = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', " \
          "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"


def order_baskets(lines: DataFrame) -> DataFrame:
    """Distinct (basket = order_id, item = product_id) pairs."""
    clean = lines.select(null_tokens_to_null(F.col("order_id")).alias("order_id"),
                         null_tokens_to_null(F.col("product_id")).alias("product_id"))
    return baskets.basket_items(clean, "order_id", "product_id")


def order_count(lines: DataFrame) -> int:
    """The number of orders (distinct non-null order ids), empty baskets too."""
    ids = null_tokens_to_null(F.col("order_id"))
    return global_value(lines.select(ids.alias("o")), F.count_distinct("o"))


def product_copurchase_pairs(lines: DataFrame) -> DataFrame:
    """Product pairs (product_a < product_b) in at least two orders, with the order count."""
    return (baskets.copurchase_pairs(order_baskets(lines), 2)
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("baskets").alias("orders")))


def association_rules(lines: DataFrame) -> DataFrame:
    """One-to-one rules between products together in at least two orders."""
    return baskets.association_rules(order_baskets(lines), order_count(lines), 2)


def frequent_itemsets(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Product sets in at least max(2, ceil(share × orders)) orders."""
    n = order_count(lines)
    found = baskets.frequent_itemsets(order_baskets(lines), baskets.min_support_count(n, share))
    return found.select("items", "size", F.col("baskets").alias("orders"))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL for pairs and rules.

_BASKETS_SQL = f"""
WITH c AS (SELECT CASE WHEN order_id IN {_TOKENS} THEN NULL ELSE order_id END AS o,
                  CASE WHEN product_id IN {_TOKENS} THEN NULL ELSE product_id END AS p
           FROM order_lines),
b AS (SELECT DISTINCT o, p FROM c WHERE o IS NOT NULL AND p IS NOT NULL),
pr AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
       GROUP BY 1, 2 HAVING count(*) >= 2)
"""

PRODUCT_COPURCHASE_PAIRS_SQL = _BASKETS_SQL + "SELECT a AS product_a, b AS product_b, n AS orders FROM pr"

ASSOCIATION_RULES_SQL = _BASKETS_SQL + """,
s AS (SELECT p, count(*) AS n FROM b GROUP BY p),
t AS (SELECT count(DISTINCT o) AS n FROM c WHERE o IS NOT NULL),
r AS (SELECT a AS ante, b AS cons, n FROM pr UNION ALL SELECT b, a, n FROM pr)
SELECT r.ante AS antecedent, r.cons AS consequent, r.n AS support, r.n / sa.n AS confidence,
       (r.n / sa.n) / (sc.n / t.n) AS lift
FROM r JOIN s sa ON sa.p = r.ante JOIN s sc ON sc.p = r.cons, t
"""
