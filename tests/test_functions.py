"""Hand-computed cases for the column expressions: day-first times, money texts, null tokens,
typed numbers, half-to-even labels and city folding."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions import (
    comma_amount,
    fold_city,
    normalize_timestamp,
    null_tokens_to_null,
    order_ts,
    plain_amount,
    to_integer,
    to_number,
)
from shoplens.operators.aggregates import round_half_even


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("text, norm, ts", [
    ("05-03-2017 9:41", "2017-03-05 09:41:00", dt.datetime(2017, 3, 5, 9, 41)),
    ("10-05-2017  19:12", "2017-05-10 19:12:00", dt.datetime(2017, 5, 10, 19, 12)),
    ("5-3-2017 09:05", "2017-03-05 09:05:00", dt.datetime(2017, 3, 5, 9, 5)),
    ("31-02-2017 10:15", "31-02-2017 10:15", None),
    ("unknown", "unknown", None),
    ("5/6/2017 10:00", "5/6/2017 10:00", None),
    ("2017-06-05 14:22:00", "2017-06-05 14:22:00", dt.datetime(2017, 6, 5, 14, 22)),
    (" 05-03-2017 9:41", " 05-03-2017 9:41", None),
    ("05-03-2017 24:00", "05-03-2017 24:00", None),
    (None, None, None),
])
def test_timestamps(spark, text, norm, ts):
    assert _one(spark, normalize_timestamp, text) == norm
    assert _one(spark, order_ts, text) == ts


@pytest.mark.parametrize("text, plain, comma", [
    ("155,2", None, Decimal("155.200")),
    ("93,261", None, Decimal("93.261")),
    ("120", Decimal("120.000"), Decimal("120.000")),
    ("12.3456", Decimal("12.346"), Decimal("12.346")),
    ("-0.0005", Decimal("-0.001"), Decimal("-0.001")),
    ("NA", None, None),
    ("1,2,3", None, None),
    ("5.", None, None),
    ("", None, None),
])
def test_amounts(spark, text, plain, comma):
    assert _one(spark, plain_amount, text) == plain
    assert _one(spark, comma_amount, text) == comma


def test_null_tokens_and_numbers(spark):
    assert _one(spark, null_tokens_to_null, "NA") is None
    assert _one(spark, null_tokens_to_null, "na") == "na"
    assert _one(spark, to_integer, "+7") == 7
    assert _one(spark, to_integer, "7.0") is None
    assert _one(spark, to_integer, "99999999999") is None
    assert _one(spark, to_number, "12.5") == 12.5
    assert _one(spark, to_number, "-1") is None


@pytest.mark.parametrize("value, label", [(3.125, 3.12), (1.015, 1.01), (2.675, 2.68),
                                          (0.5, 0.5), (12.345678, 12.35)])
def test_half_to_even_labels(spark, value, label):
    assert _one(spark, lambda c: round_half_even(c, 2), value, "double") == label


def test_city_folding(spark):
    # Invented spellings of one city.
    rows = [("São Paulo ",), ("SAO PAULO",), ("sao  paulo",), ("\tSão Paulo",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string")
           .select(fold_city(F.col("c"))).collect()]
    assert got == ["sao paulo"] * 4 + [None]


def test_trailing_line_breaks_and_second_sixty_are_not_accepted(spark):
    from shoplens.functions.amounts import comma_amount
    from shoplens.functions.timestamps import read_iso_timestamp
    row = spark.createDataFrame([("155,2\n", "2017-05-10 10:00:60")], "a string, t string").select(
        comma_amount(F.col("a")), read_iso_timestamp(F.col("t"))).first()
    assert tuple(row) == (None, None)


def test_order_times_are_taken_apart_once(spark):
    """Each of the two forms builds its moment in one place, after the text's shape is known."""
    times = spark.range(1).select(order_ts(F.col("id").cast("string")).alias("at"))
    plan = times._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_make_timestamp_ntz") == 2
