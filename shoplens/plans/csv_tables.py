"""Reloading CSV tables that were written with a header, when no schema is at hand.

Missing values and column types are found from all rows, not from a sample at the top: one pass
tests every column against every type at once."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import null_tokens_to_null
from shoplens.plans.exports import READ_OPTIONS

# Types from the narrowest to the widest, with the texts that each accepts.
TYPE_PATTERNS = {
    "integer": r"^[+-]?[0-9]+\z",
    "number": r"^[+-]?[0-9]+(\.[0-9]+)?\z",
    "boolean": r"^(?i:true|false)\z",
}
SPARK_TYPES = {"integer": "bigint", "number": "double", "boolean": "boolean", "text": "string"}
LONG_DIGITS = 18  # whole numbers of more characters may not fit a bigint


def read_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table's fields as text, null where a field is empty or a missing-value token. Quoted
    fields may hold commas, quotes and line breaks; files are read in parallel, each by one task."""
    raw = spark.read.options(**READ_OPTIONS).csv(folder)
    return raw.select(*[null_tokens_to_null(_column(c)).alias(c) for c in raw.columns])


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def profile_columns(table: DataFrame, text: Collection[str] = (),
                    number: Collection[str] = ()) -> DataFrame:
    """One row per column of a text table: ``column_name``, ``row_count``, ``nulls``,
    ``inferred_type`` and ``longest``, the length of its longest value.

    A type fits if all non-null values have its form; a column without values is text. Columns
    named in ``text`` (such as ids that happen to be digits) or ``number`` have that type anyway."""
    known = {**dict.fromkeys(text, "text"), **dict.fromkeys(number, "number")}

    def profile(name: str) -> Column:
        value = _column(name)
        found = F.lit("text")
        for kind, pattern in reversed(TYPE_PATTERNS.items()):
            found = F.when(F.every(value.rlike(pattern)), kind).otherwise(found)
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                        F.count_if(value.isNull()).alias("nulls"),
                        F.lit(known[name]).alias("inferred_type") if name in known
                        else found.alias("inferred_type"),
                        F.max(F.length(value)).alias("longest"))

    return table.agg(F.array(*[profile(c) for c in table.columns]).alias("c")).select(F.inline("c"))


def with_types(table: DataFrame, profile: DataFrame) -> DataFrame:
    """The text table with each column in the type found for it. Whole numbers too long for a bigint
    become decimals, and those too long for these stay text, so no value is lost."""
    types = {}
    for row in profile.collect():  # one row per column
        kind = SPARK_TYPES[row["inferred_type"]]
        if row["inferred_type"] == "integer" and row["longest"] > LONG_DIGITS:
            kind = "decimal(38,0)" if row["longest"] <= 38 else "string"
        types[row["column_name"]] = kind
    return table.select(*[_column(c).cast(types[c]).alias(c) for c in table.columns])
