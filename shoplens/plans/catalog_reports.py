"""Catalog-side reports: category roll-ups, unsold and unknown products, price bands, shipping,
and the quality checks on raw product records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import comma_amount, order_ts
from shoplens.operators.aggregates import sum_or_zero, with_share
from shoplens.operators.joins import drop_matching
from shoplens.plans.sales_tables import (
    CATALOG_SQL,
    FACT_WITH_TS_CTE,
    MONEY_PLAIN_SQL,
    RAW_ORDER_TS_SQL,
    catalog_keys,
)
from shoplens.schemas import CATALOG_COLUMNS

# Leftover HTML entities: numeric ones and the four common named ones.
HTML_ENTITY_PATTERN = r"&#[0-9]+;|&amp;|&quot;|&lt;|&gt;"


def category_level_rollup(fact: DataFrame) -> DataFrame:
    """Lines and quantity for every prefix of the catalog category path: a line with a path of
    n levels counts once at each of its n prefixes."""
    rows = fact.where(F.col("categories").isNotNull() & (F.size("categories") > 0))
    levels = rows.select("quantity", "categories",
                         F.explode(F.sequence(F.lit(1), F.size("categories"))).alias("level"))
    return (levels.groupBy(F.slice("categories", 1, F.col("level")).alias("path"))
            .agg(F.first("level").cast("int").alias("level"),
                 F.count(F.lit(1)).alias("lines"),
                 sum_or_zero("quantity").cast("bigint").alias("total_quantity"))
            .select("level", "path", "lines", "total_quantity"))


def products_never_sold(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalog products that no raw order line names, whatever its status or file."""
    sold = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (drop_matching(catalog, sold, "objectID", "product_id")
            .select("objectID", "name", "brand", "price"))


def orders_missing_product(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Raw order lines whose product_id is null or not in the catalog, per product_id value. Lines
    are summed up by product first, so a hot product meets the catalog as a single row."""
    products = (lines.withColumn("order_ts", order_ts(F.col("timestamp")))
                .groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_distinct("order_id").alias("orders"),
                     F.min("order_ts").alias("first_order_ts"),
                     F.max("order_ts").alias("last_order_ts")))
    return drop_matching(products, catalog_keys(records), "product_id", "objectID")


def price_band_sales(fact: DataFrame) -> DataFrame:
    """Lines, quantity, decimal-comma revenue and distinct products per catalog price band."""
    return (fact.groupBy("price_range")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_or_zero("quantity").cast("bigint").alias("total_quantity"),
                 sum_or_zero(comma_amount(F.col("price_MRP"))).cast("double").alias("revenue"),
                 F.count_distinct("product_id").alias("products")))


def free_shipping_share(fact: DataFrame) -> DataFrame:
    """Lines, orders and share of lines per catalog free-shipping flag (true, false, null)."""
    counts = (fact.groupBy("free_shipping")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_distinct("order_id").alias("orders")))
    return with_share(counts, "lines", "percentage", 100.0, bounded=True)


def _as_text(df: DataFrame, name: str):
    """A faithful text form of any column, for counting distinct values of mixed types."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def catalog_field_profile(records: DataFrame) -> DataFrame:
    """Per column of the raw records: rows, nulls, distinct non-null values and rows holding a
    leftover HTML entity (string columns only).

    The record is unpivoted to (field, value text) pairs and aggregated by field; distinct values
    are counted in two phases over (field, value), so no single task sees a whole column."""
    fields = records.columns
    is_string = {f: isinstance(records.schema[f].dataType, T.StringType) for f in fields}
    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"), _as_text(records, f).alias("value"),
                 (F.col(f).rlike(HTML_ENTITY_PATTERN) if is_string[f] else F.lit(False))
                 .alias("html"))
        for f in fields])
    long = records.select(F.inline(pairs))
    return (long.groupBy("field")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.count_if(F.coalesce(F.col("html"), F.lit(False))).alias("html_entities")))


def catalog_conflicts(records: DataFrame) -> DataFrame:
    """Per repeated objectID and catalog field whose copies disagree: the number of records and
    of distinct values (null counted once as a value)."""
    fields = [c for c in CATALOG_COLUMNS if c != "objectID"]
    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.coalesce(F.concat(F.lit("v"), _as_text(records, f)), F.lit("null"))
                 .alias("value"))
        for f in fields])
    long = records.where(F.col("objectID").isNotNull()).select("objectID", F.inline(pairs))
    return (long.groupBy("objectID", "field")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("value").alias("variants"))
            .where((F.col("records") > 1) & (F.col("variants") > 1)))


def product_name_collisions(catalog: DataFrame) -> DataFrame:
    """Catalog names held by two or more objectIDs, with the sorted list of those ids."""
    return (catalog.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sort_array(F.collect_list("objectID")).alias("product_ids"))
            .where(F.col("product_count") > 1))


def category_path_mismatches(records: DataFrame) -> DataFrame:
    """Records whose facets lvl0..lvl3 differ from the path prefixes joined by ' > ', or whose
    path or facets are missing, with the first level that differs."""
    cats = F.col("categories")
    n = F.size(cats)
    diffs = []
    for i in range(4):
        expected = F.when(F.lit(i) < n, F.array_join(F.slice(cats, 1, i + 1), " > "))
        actual = F.col("hierarchicalCategories").getField(f"lvl{i}")
        diffs.append(F.when(~expected.eqNullSafe(actual), F.lit(i)))
    first_bad = F.when(cats.isNull() | F.col("hierarchicalCategories").isNull(), F.lit(0)) \
        .otherwise(F.coalesce(*diffs))
    return (records.select("src_file", "src_pos", "objectID",
                           F.when(cats.isNotNull(), n).cast("int").alias("depth"),
                           first_bad.cast("int").alias("first_bad_level"))
            .where(F.col("first_bad_level").isNotNull()))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL for the same reports.

CATEGORY_LEVEL_ROLLUP_SQL = FACT_WITH_TS_CTE + """,
p AS (SELECT quantity, CAST(unnest(range(1, len(categories) + 1)) AS INTEGER) AS level, categories
      FROM fact WHERE categories IS NOT NULL AND len(categories) > 0)
SELECT level, categories[1:level] AS path, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM p GROUP BY level, categories[1:level]
"""

PRODUCTS_NEVER_SOLD_SQL = f"""
SELECT objectID, name, brand, price FROM ({CATALOG_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.product_id = c.objectID)
"""

ORDERS_MISSING_PRODUCT_SQL = f"""
WITH k AS (SELECT DISTINCT objectID FROM product_records WHERE objectID IS NOT NULL)
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       min({RAW_ORDER_TS_SQL}) AS first_order_ts, max({RAW_ORDER_TS_SQL}) AS last_order_ts
FROM order_lines o WHERE product_id IS NULL OR product_id NOT IN (SELECT objectID FROM k)
GROUP BY product_id
"""

PRICE_BAND_SALES_SQL = FACT_WITH_TS_CTE + f"""
SELECT price_range, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum({MONEY_PLAIN_SQL('price_MRP', True)}), 0) AS DOUBLE) AS revenue,
       count(DISTINCT product_id) AS products
FROM fact GROUP BY price_range
"""

FREE_SHIPPING_SHARE_SQL = FACT_WITH_TS_CTE + """
SELECT free_shipping, lines, orders, lines / sum(lines) OVER () * 100 AS percentage
FROM (SELECT free_shipping, count(*) AS lines, count(DISTINCT order_id) AS orders FROM fact
      GROUP BY free_shipping)
"""

CATALOG_CONFLICTS_SQL = """
WITH r AS (SELECT * FROM product_records WHERE objectID IS NOT NULL),
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT objectID, '{f}' AS field, "
    f"coalesce('v' || CAST({'to_json(' + f + ')' if f in ('categories', 'hierarchicalCategories') else f} AS VARCHAR), 'null') AS value FROM r"
    for f in CATALOG_COLUMNS if f != "objectID") + """)
SELECT objectID, field, count(*) AS records, count(DISTINCT value) AS variants
FROM l GROUP BY 1, 2 HAVING count(*) > 1 AND count(DISTINCT value) > 1
"""

PRODUCT_NAME_COLLISIONS_SQL = f"""
SELECT name, count(*) AS product_count, list_sort(list(objectID)) AS product_ids
FROM ({CATALOG_SQL}) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
"""

CATEGORY_PATH_MISMATCHES_SQL = """
WITH e AS (SELECT src_file, src_pos, objectID, categories c, hierarchicalCategories h,
                  len(categories) AS n FROM product_records),
d AS (SELECT *, CASE WHEN c IS NULL OR h IS NULL THEN 0
""" + "\n".join(
    f"  WHEN (CASE WHEN {i} < n THEN array_to_string(c[1:{i + 1}], ' > ') END) "
    f"IS DISTINCT FROM h.lvl{i} THEN {i}" for i in range(4)) + """
  END AS first_bad_level FROM e)
SELECT src_file, src_pos, objectID, CAST(n AS INTEGER) AS depth,
       CAST(first_bad_level AS INTEGER) AS first_bad_level
FROM d WHERE first_bad_level IS NOT NULL
"""

_STRING_FIELDS = ("name", "description", "brand", "type", "price_range", "image", "url",
                  "objectID", "src_file")

CATALOG_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count(*) AS records, count(*) FILTER (WHERE \"{f}\" IS NULL) AS nulls, "
    f"count(DISTINCT \"{f}\") AS distinct_values, "
    + (f"count(*) FILTER (WHERE regexp_matches(\"{f}\", '&#[0-9]+;|&amp;|&quot;|&lt;|&gt;'))"
       if f in _STRING_FIELDS else "CAST(0 AS BIGINT)")
    + " AS html_entities FROM product_records"
    for f in CATALOG_COLUMNS + ["src_file", "src_pos"])
