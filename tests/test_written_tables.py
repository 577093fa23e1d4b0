"""Outputs that replace their predecessors, CSV tables without a schema, and split orders."""

import pytest

from shoplens.plans import order_tables

TABLE = [("007", "1,5", "1", "True", "12", None, "a\n\"b\",c"),
         ("NA", "2", "-3", "false", "9.5", None, "None"),
         (None, "", "+4", None, None, "n/a", " x "),
         ("12", "3", "99999999999999999999", "TRUE", "7", None, "5")]


def balances(spark, rows):
    typed = spark.createDataFrame(rows, "order_id string, quantity int, product_id string, seller_id "
                                        "string, price_MRP string, payment_type string, "
                                        "payment_installments int, payment string")
    result = order_tables.order_balances(order_tables.order_items(typed),
                                         order_tables.order_payments(typed))
    return {r["order_id"]: tuple(r)[1:] for r in result.collect()}


def test_prices_and_payments_count_once(spark):
    first = [("x", 1, "p", "s", "10,5", "voucher", 1, "7"), ("x", 2, "q", "s", "2", "voucher", 1, "7")]
    others = [("y", 2, None, None, None, "boleto", 1, "3"), (None, 1, "p", "s", "1", "boleto", 1, "1")]
    assert balances(spark, first + others) == {"x": (2, 1, 12.5, 7.0, -5.5), "y": (1, 0, 0.0, 0.0, 0.0)}
    # A second, equal voucher repeats both lines: it is paid again, and no item is added.
    assert balances(spark, 2 * first)["x"] == (2, 2, 12.5, 14.0, 1.5)
