"""Trend reports on a few invented order lines, with results worked out by hand."""

import datetime as dt

from shoplens.plans import trends


def at(text):
    return dt.datetime.fromisoformat(text)


def test_seller_months_and_cancel_share(spark):
    rows = [("s", at("2017-01-05"), "canceled", "10,5"), ("s", at("2017-01-09"), "delivered", None),
            ("s", at("2017-03-01"), None, "1"), ("s", None, "canceled", "9"),
            (None, at("2017-03-01"), "canceled", "9")]
    fact = spark.createDataFrame(
        rows, "seller_id string, order_ts timestamp_ntz, order_status string, price_MRP string")
    found = trends.seller_monthly_trend(fact).orderBy("month").collect()
    assert [tuple(r) for r in found] == [
        ("s", dt.date(2017, 1, 1), 2, 10.5, 0.5, None), ("s", dt.date(2017, 3, 1), 1, 1.0, 0.0, -0.5)]


def test_gaps_between_orders(spark):
    rows = [("c", "b", at("2017-01-01T23:00")), ("c", "b", at("2017-01-03")),
            ("c", "a", at("2017-01-02T01:00")), ("c", "d", at("2017-01-12")), ("c", "x", None),
            ("once", "o", at("2017-01-01")), (None, "n", at("2017-01-01"))]
    typed = spark.createDataFrame(rows, "customer_id string, order_id string, order_ts timestamp_ntz")
    found = trends.repeat_purchase_interval(typed).orderBy("order_ts").collect()
    assert [(r.order_id, r.previous_order_id, r.gap_days, r.median_gap_days) for r in found] == [
        ("a", "b", 1, 5.5), ("d", "a", 10, 5.5)]
