"""Column expressions: null tokens, typed numbers, day-first timestamps, money texts, city names.

Every function here returns a Spark ``Column`` built from built-in expressions, so it stays
inside whole-stage code generation."""

from shoplens.functions.amounts import comma_amount, plain_amount
from shoplens.functions.text import (
    fold_city,
    null_tokens_to_null,
    to_integer,
    to_number,
)
from shoplens.functions.timestamps import normalize_timestamp, order_ts, read_iso_timestamp

__all__ = [
    "comma_amount", "plain_amount", "fold_city", "null_tokens_to_null", "to_integer",
    "to_number", "normalize_timestamp", "order_ts", "read_iso_timestamp",
]
