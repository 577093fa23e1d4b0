"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import NULL_TOKENS

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def null_tokens_to_null(col: Column) -> Column:
    """A value exactly equal to one of the missing-value tokens becomes null."""
    return F.when(~col.isin(NULL_TOKENS), col)


def to_integer(col: Column) -> Column:
    """Optional sign and digits to an int; anything else (or out of range) to null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def to_number(col: Column) -> Column:
    """Digits with an optional dot and digits to a double; anything else to null."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def _fold_city_udf(cities: pd.Series) -> pd.Series:
    return cities.map(_fold, na_action="ignore")


def fold_city(col: Column) -> Column:
    """City name folded for grouping: compatibility decomposition without combining marks,
    lower case, white space runs made one space and trimmed.

    Spark has no Unicode normalization built in, so this is an Arrow-batched pandas UDF; callers
    apply it to distinct city names, never to every order line."""
    return _fold_city_udf(col)
