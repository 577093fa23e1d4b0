"""Column lists, types and fixed vocabularies of the marketplace exports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of an order CSV export, in export order.
ORDER_COLUMNS = [
    "order_id", "customer_id", "quantity", "price_MRP", "payment", "timestamp", "rating",
    "product_category", "product_id", "payment_type", "order_status", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm", "customer_city",
    "customer_state", "seller_id", "seller_city", "seller_state", "payment_installments",
]

# Columns of orders and catalog that identify something: text, also where all are digits.
ID_COLUMNS = ["order_id", "customer_id", "product_id", "seller_id", "objectID"]

# Order columns that hold whole numbers, and those that hold measurements.
INTEGER_COLUMNS = ["quantity", "rating", "payment_installments"]
NUMBER_COLUMNS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]

# Texts that a CSV reload reads as missing values (the pandas default NA tokens).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The known misspelling of an order status and its repair.
STATUS_FIXES = {"dereviled": "delivered"}

# Order statuses the export is known to use (including the misspelling).
KNOWN_STATUSES = [
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "dereviled",
]

FACETS_TYPE = T.StructType([T.StructField(f"lvl{i}", T.StringType()) for i in range(4)])

# The 14 fields of a catalog product record, in catalog order.
CATALOG_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("hierarchicalCategories", FACETS_TYPE),
    T.StructField("type", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("price_range", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("free_shipping", T.BooleanType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("objectID", T.StringType()),
])
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

# Money texts become decimals with this precision before any sum.
MONEY_TYPE = "decimal(18,3)"
