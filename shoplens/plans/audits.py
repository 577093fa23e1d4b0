"""Audits of raw order lines: format rule checks with a quarantine table, and exact repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import comma_amount, null_tokens_to_null, order_ts
from shoplens.plans.sales_tables import _TOKENS_SQL, _iso_ts_sql, _money_sql, _norm_ts_sql
from shoplens.schemas import KNOWN_STATUSES, ORDER_COLUMNS

ID_PATTERN = r"^[0-9a-f]{32}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
ID_COLUMNS = ["order_id", "customer_id", "product_id", "seller_id"]


def order_line_rules(lines: DataFrame) -> DataFrame:
    """Each raw line with ``rules``, the list of format rules it breaks (null tokens count as
    missing values)."""
    c = {name: null_tokens_to_null(F.col(name)) for name in ORDER_COLUMNS}

    def bad_digits(v):
        return v.isNotNull() & ~v.rlike(DIGITS_PATTERN)

    rating = c["rating"].try_cast("decimal(38,0)")
    installments = c["payment_installments"].try_cast("decimal(38,0)")
    checks = {
        "missing_order_id": c["order_id"].isNull(),
        "bad_id": F.greatest(*[(c[i].isNotNull() & ~c[i].rlike(ID_PATTERN)) for i in ID_COLUMNS]),
        "bad_amount": F.greatest(*[(c[m].isNotNull() & comma_amount(c[m]).isNull())
                                   for m in ("price_MRP", "payment")]),
        "bad_timestamp": c["timestamp"].isNotNull() & order_ts(c["timestamp"]).isNull(),
        "bad_integer": (bad_digits(c["quantity"]) | bad_digits(c["rating"])
                        | bad_digits(c["payment_installments"])
                        | (c["rating"].isNotNull() & ~F.coalesce(rating.between(1, 5), F.lit(False)))
                        | (c["payment_installments"].isNotNull()
                           & ~F.coalesce(installments >= 1, F.lit(False)))),
        "unknown_status": c["order_status"].isNotNull() & ~c["order_status"].isin(KNOWN_STATUSES),
    }
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                     lambda x: x.isNotNull())
    return lines.withColumn("rules", rules)


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Breaking lines per source file and rule (repeats counted)."""
    return count_breaks(order_line_rules(lines))


def count_breaks(flagged: DataFrame) -> DataFrame:
    """Lines per source file and rule from lines carrying their ``rules`` list."""
    broken = flagged.select("src_file", F.explode("rules").alias("rule"))
    return broken.groupBy("src_file", "rule").agg(F.count(F.lit(1)).alias("n_lines"))


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write every line that breaks a rule, with its rules, as a new Parquet table at
    ``path`` (an existing folder is an error, never replaced)."""
    (order_line_rules(lines).where(F.size("rules") > 0)
     .write.mode("errorifexists").parquet(path))


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Groups of raw lines equal in all columns (nulls equal) that occur more than once."""
    cols = lines.columns
    return (lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL for the same reports.

def _n(c: str) -> str:
    return f"(CASE WHEN \"{c}\" IN ({_TOKENS_SQL}) THEN NULL ELSE \"{c}\" END)"


def _bad_digits(c: str) -> str:
    return f"({_n(c)} IS NOT NULL AND NOT regexp_matches({_n(c)}, '^[0-9]+$'))"


VALIDATE_ORDER_LINES_SQL = """
WITH r AS (SELECT src_file, [""" + ",\n".join([
    f"CASE WHEN {_n('order_id')} IS NULL THEN 'missing_order_id' END",
    "CASE WHEN " + " OR ".join(f"({_n(i)} IS NOT NULL AND NOT regexp_matches({_n(i)}, '^[0-9a-f]{{32}}$'))".replace("{{", "{").replace("}}", "}") for i in ID_COLUMNS) + " THEN 'bad_id' END",
    "CASE WHEN " + " OR ".join(f"({_n(m)} IS NOT NULL AND {_money_sql(_n(m), True)} IS NULL)" for m in ("price_MRP", "payment")) + " THEN 'bad_amount' END",
    f"CASE WHEN {_n('timestamp')} IS NOT NULL AND {_iso_ts_sql(_norm_ts_sql(_n('timestamp')))} IS NULL THEN 'bad_timestamp' END",
    "CASE WHEN " + " OR ".join([_bad_digits("quantity"), _bad_digits("rating"), _bad_digits("payment_installments"),
        f"({_n('rating')} IS NOT NULL AND NOT coalesce(TRY_CAST({_n('rating')} AS DECIMAL(38,0)) BETWEEN 1 AND 5, false))",
        f"({_n('payment_installments')} IS NOT NULL AND NOT coalesce(TRY_CAST({_n('payment_installments')} AS DECIMAL(38,0)) >= 1, false))"]) + " THEN 'bad_integer' END",
    f"CASE WHEN {_n('order_status')} IS NOT NULL AND {_n('order_status')} NOT IN (" + ", ".join(f"'{s}'" for s in KNOWN_STATUSES) + ") THEN 'unknown_status' END",
]) + """] AS rules FROM order_lines),
x AS (SELECT src_file, unnest(rules) AS rule FROM r)
SELECT src_file, rule, count(*) AS n_lines FROM x WHERE rule IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_ORDER_LINES_SQL = (
    "SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL HAVING count(*) > 1")
