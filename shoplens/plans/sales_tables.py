"""Typed order lines, the deduplicated catalog, the catalog-filtered orders and the sales fact.

``fact`` is the table every sales report starts from: one row per order line whose product is in
the catalog, with that product's catalog record attached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    comma_amount,
    normalize_timestamp,
    null_tokens_to_null,
    order_ts,
    plain_amount,
    read_iso_timestamp,
    to_integer,
    to_number,
)
from shoplens.operators.dedup import first_per_key
from shoplens.operators.joins import keep_matching
from shoplens.schemas import (
    CATALOG_COLUMNS,
    INTEGER_COLUMNS,
    NULL_TOKENS,
    NUMBER_COLUMNS,
    ORDER_COLUMNS,
    STATUS_FIXES,
)

# Column order of the fact table: order columns (order rating as rating_x), then the catalog
# fields (catalog rating as rating_y).
FACT_ORDER_COLUMNS = [("rating_x" if c == "rating" else c) for c in ORDER_COLUMNS]
FACT_CATALOG_COLUMNS = [("rating_y" if c == "rating" else c) for c in CATALOG_COLUMNS]
FACT_COLUMNS = FACT_ORDER_COLUMNS + FACT_CATALOG_COLUMNS


def type_order_lines(lines: DataFrame, with_time: bool = False) -> DataFrame:
    """Null tokens to null in every export column, integer and number columns typed, timestamp
    rewritten to its normalized text; ids and money stay text. ``src_file`` is kept.

    ``with_time`` appends ``order_ts``, the line's moment, parsed from the raw text directly
    (cheaper than re-reading the normalized text, and what every time-based report needs)."""
    cols = []
    for c in ORDER_COLUMNS:
        v = null_tokens_to_null(F.col(c))
        if c in INTEGER_COLUMNS:
            v = to_integer(v)
        elif c in NUMBER_COLUMNS:
            v = to_number(v)
        elif c == "timestamp":
            v = normalize_timestamp(v)
        cols.append(v.alias(c))
    extra = [F.col(c) for c in lines.columns if c not in ORDER_COLUMNS]
    if with_time:
        extra.append(order_ts(null_tokens_to_null(F.col("timestamp"))).alias("order_ts"))
    return lines.select(*cols, *extra)


def normalize_timestamps(lines: DataFrame) -> DataFrame:
    """One row per distinct non-null timestamp text with its normalized text and moment."""
    ts = lines.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return ts.select("timestamp",
                     normalize_timestamp(F.col("timestamp")).alias("timestamp_norm"),
                     order_ts(F.col("timestamp")).alias("order_ts"))


def coerce_amounts(lines: DataFrame) -> DataFrame:
    """One row per distinct non-null money text with its plain and decimal-comma readings."""
    texts = (lines.select(F.col("price_MRP").alias("amount_text"))
             .unionByName(lines.select(F.col("payment").alias("amount_text")))
             .where(F.col("amount_text").isNotNull())
             .distinct())
    return texts.select("amount_text",
                        plain_amount(F.col("amount_text")).alias("plain"),
                        comma_amount(F.col("amount_text")).alias("comma"))


def repaired_status(status: Column, fixes: dict[str, str] | None = None) -> Column:
    """An order status with whole known misspellings replaced (case-sensitive)."""
    for wrong, right in (STATUS_FIXES if fixes is None else fixes).items():
        status = F.when(status == F.lit(wrong), F.lit(right)).otherwise(status)
    return status


def fix_order_status(lines: DataFrame, fixes: dict[str, str] | None = None) -> DataFrame:
    """Replace misspelt status values; everything else is untouched."""
    return lines.withColumn("order_status", repaired_status(F.col("order_status"), fixes))


def dedup_catalog(records: DataFrame, fields: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """One record per non-null objectID, kept whole: the smallest by (src_file, src_pos). Name the
    ``fields`` that are needed, and no others (such as long descriptions) are read."""
    return first_per_key(records, "objectID", ["src_file", "src_pos"], keep=fields)


def catalog_keys(records: DataFrame) -> DataFrame:
    """The non-null objectIDs of product records (or of the catalog), for membership filters. They
    stay repeated: filters don't mind, and without an aggregate in the plan, adaptive execution can
    split the lines of a hot product."""
    return records.select("objectID").where(F.col("objectID").isNotNull())


def filter_known_products(lines: DataFrame, records: DataFrame) -> DataFrame:
    """The written orders table: raw lines (timestamp normalized, status not corrected) whose
    product_id is the objectID of some product record, i.e. of a catalog record."""
    known = keep_matching(lines, catalog_keys(records), "product_id", "objectID")
    return known.select(*[(normalize_timestamp(F.col(c)).alias(c) if c == "timestamp"
                           else F.col(c)) for c in ORDER_COLUMNS])


def build_fact(lines: DataFrame, catalog: DataFrame, keep_source: bool = False,
               with_time: bool = False) -> DataFrame:
    """Typed, status-corrected order lines joined many-to-one to their catalog record.

    A plain inner equi-join: the catalog has no size bound, so the planner picks the strategy
    and adaptive execution splits the hot product's partition, given a catalog that was written
    before. It may hold only some of its fields; the fact then has only those. ``keep_source`` appends the
    line's ``src_file`` (used by incremental refreshes); ``with_time`` appends ``order_ts``
    (used by the time-based reports; unused columns are pruned away)."""
    typed = fix_order_status(type_order_lines(lines, with_time=with_time))
    left = typed.withColumnRenamed("rating", "rating_x")
    fields = [c for c in CATALOG_COLUMNS if c in catalog.columns]
    right = catalog.select(*[F.col(c).alias("rating_y" if c == "rating" else c) for c in fields])
    joined = left.join(right, F.col("product_id") == F.col("objectID"), "inner")
    cols = FACT_ORDER_COLUMNS + right.columns + (["src_file"] if keep_source else []) + (["order_ts"] if with_time else [])
    return joined.select(*cols)


def with_order_time(df: DataFrame) -> DataFrame:
    """``df`` with ``order_ts``: kept when already present, else read from the normalized
    ``timestamp`` text (as when a written fact table is read back)."""
    if "order_ts" in df.columns:
        return df
    return df.withColumn("order_ts", read_iso_timestamp(F.col("timestamp")))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating the same tables over the raw tables registered as views. Used by the tests
# as an independent statement of what the Spark plans compute.

def _sql_str_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_TOKENS_SQL = _sql_str_list(NULL_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN \"{c}\" IN ({_TOKENS_SQL}) THEN NULL ELSE \"{c}\" END"


def _norm_ts_sql(expr: str) -> str:
    sq = f"regexp_replace({expr}, '\\s+', ' ', 'g')"
    pat = "'^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$'"
    parts = [f"CAST(regexp_extract({sq}, {pat}, {i}) AS INTEGER)" for i in (3, 2, 1, 4, 5)]
    padded = f"printf('%04d-%02d-%02d %02d:%02d:00', {', '.join(parts)})"
    parsed = (f"CASE WHEN regexp_matches({sq}, {pat}) "
              f"THEN try_strptime({padded}, '%Y-%m-%d %H:%M:%S') END")
    return f"coalesce(strftime({parsed}, '%Y-%m-%d %H:%M:%S'), {expr})"


def _iso_ts_sql(expr: str) -> str:
    pat = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
    return (f"CASE WHEN regexp_matches({expr}, {pat}) "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END")


def _typed_col_sql(c: str) -> str:
    v = _nulled(c)
    if c in INTEGER_COLUMNS:
        return f"CASE WHEN regexp_matches({v}, '^[+-]?[0-9]+$') THEN TRY_CAST({v} AS INTEGER) END"
    if c in NUMBER_COLUMNS:
        return f"CASE WHEN regexp_matches({v}, '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({v} AS DOUBLE) END"
    if c == "timestamp":
        return _norm_ts_sql(v)
    return v


def _money_sql(expr: str, comma: bool) -> str:
    e = f"replace({expr}, ',', '.')" if comma else expr
    return (f"CASE WHEN regexp_matches({e}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST({e} AS DECIMAL(18,3)) END")


TYPED_ORDER_LINES_SQL = (
    "SELECT " + ", ".join(f"{_typed_col_sql(c)} AS \"{c}\"" for c in ORDER_COLUMNS)
    + ", src_file FROM order_lines")

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT timestamp, {_norm_ts_sql('timestamp')} AS timestamp_norm,
       {_iso_ts_sql(_norm_ts_sql('timestamp'))} AS order_ts
FROM (SELECT DISTINCT timestamp FROM order_lines WHERE timestamp IS NOT NULL)
"""

COERCE_AMOUNTS_SQL = f"""
SELECT amount_text, {_money_sql('amount_text', False)} AS plain,
       {_money_sql('amount_text', True)} AS comma
FROM (SELECT price_MRP AS amount_text FROM order_lines UNION
      SELECT payment FROM order_lines) WHERE amount_text IS NOT NULL
"""

CATALOG_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c in CATALOG_COLUMNS) + " FROM ("
    "SELECT *, row_number() OVER (PARTITION BY objectID ORDER BY src_file, src_pos) AS rn "
    "FROM product_records WHERE objectID IS NOT NULL) WHERE rn = 1")

FACT_SQL = (
    "SELECT " + ", ".join(
        ("CASE WHEN l.order_status = 'dereviled' THEN 'delivered' ELSE l.order_status END "
         "AS order_status") if c == "order_status" else
        ("l.rating AS rating_x" if c == "rating" else f'l."{c}"') for c in ORDER_COLUMNS)
    + ", " + ", ".join(("c.rating AS rating_y" if c == "rating" else f'c."{c}"')
                       for c in CATALOG_COLUMNS)
    + f" FROM ({TYPED_ORDER_LINES_SQL}) l JOIN ({CATALOG_SQL}) c ON l.product_id = c.objectID")

FIX_ORDER_STATUS_SQL = (
    "SELECT " + ", ".join(
        ("CASE WHEN order_status = 'dereviled' THEN 'delivered' ELSE order_status END "
         "AS order_status") if c == "order_status" else f'"{c}"' for c in ORDER_COLUMNS)
    + ", src_file FROM order_lines")

FILTER_KNOWN_PRODUCTS_SQL = (
    "SELECT " + ", ".join((_norm_ts_sql('timestamp') + ' AS "timestamp"') if c == "timestamp"
                          else f'"{c}"' for c in ORDER_COLUMNS)
    + f" FROM order_lines WHERE product_id IN (SELECT objectID FROM ({CATALOG_SQL}))")

# Shared prefix for report SQL: the fact table with each line's moment.
FACT_WITH_TS_CTE = (f"WITH fact AS (SELECT *, {_iso_ts_sql('timestamp')} AS order_ts "
                    f"FROM ({FACT_SQL})), catalog AS ({CATALOG_SQL})")
TYPED_WITH_TS_CTE = (f"WITH typed AS (SELECT *, {_iso_ts_sql('timestamp')} AS order_ts "
                     f"FROM ({TYPED_ORDER_LINES_SQL}))")
MONEY_PLAIN_SQL = _money_sql

# The moment of a raw order time text (no null-token step): normalized, then read.
RAW_ORDER_TS_SQL = _iso_ts_sql(_norm_ts_sql("timestamp"))
