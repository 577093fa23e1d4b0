"""Reorder scores, bucket audits, reversed labels and price response on hand-made and given orders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs, label_repairs, price_response, repurchase
from shoplens.plans.bucket_audit import audit_bucket_load
from shoplens.schemas import ORDER_COLUMNS


@pytest.fixture(scope="module")
def typed(spark, data_dir):
    return jobs._typed(spark, os.path.join(data_dir, "sf0.01"))


def test_reorders_are_ranked_better_than_by_chance(typed):
    found = repurchase.repurchase_prediction(typed).toPandas()
    assert found["customer_id"].is_unique and found["score"].between(0, 1).all()
    again, ranks = found["reordered"].astype(bool), found["score"].rank()
    n = again.sum()
    assert n >= 500
    assert (ranks[again].sum() - n * (n + 1) / 2) / (n * (~again).sum()) >= 0.54


def test_later_orders_change_no_score(typed):
    latest = typed.agg(F.max("order_ts")).first()[0]
    cut = latest - dt.timedelta(days=90)
    # Of the later orders only the latest stays, which keeps the cut-off where it is.
    fewer = typed.where((F.col("order_ts") <= F.lit(cut)) | (F.col("order_ts") == F.lit(latest)))
    scores = [{r["customer_id"]: round(r["score"], 9) for r in
               repurchase.repurchase_prediction(lines).collect()} for lines in (typed, fewer)]
    assert scores[0] == scores[1]


def test_customers_without_any_answer_share_a_score(typed):
    one = typed.where("customer_id is not null and order_id is not null and order_ts is not null").limit(1)
    assert repurchase.repurchase_prediction(one).count() == 0
    assert repurchase.repurchase_prediction(typed.limit(0)).count() == 0


def test_each_state_of_a_bucket_file(spark):
    def at(day):
        return dt.datetime(2019, 1, day, 12, tzinfo=dt.timezone.utc)

    listings = spark.createDataFrame(
        [(at(9), f"orders/{name}.csv", 1, at(updated), generation, "") for name, updated, generation in [
            ("missing", 2, 1), ("same", 2, 2), ("newer", 2, 4), ("loaded", 1, 5)]]
        + [(at(9), "orders/old.csv", 1, dt.datetime(2018, 5, 1, tzinfo=dt.timezone.utc), 6, ""),
           (at(9), "README", 1, at(2), 7, ""), (at(8), "orders/gone.csv", 1, at(2), 8, "")],
        "snapshot_at timestamp, path string, size_bytes long, updated_at timestamp, generation long, "
        "md5_hash string")
    landing = spark.createDataFrame(
        [("orders/same.csv", at(2), 1, ""), ("orders/same.csv", at(3), 2, ""),
         ("orders/newer.csv", at(2), 3, ""), ("orders/newer.csv", at(10), 4, ""),
         ("orders/gone.csv", at(2), 8, ""), ("orders/missing.csv", at(10), 1, "")],
        "path string, arrived_at timestamp, generation long, body string")
    lines = spark.createDataFrame([("orders/loaded.csv",), ("orders/old.csv",)], "src_file string")
    got = audit_bucket_load(listings, lines, lines.limit(0), landing).collect()
    assert {r["path"][7:-4]: tuple(r)[1:] for r in got} == {
        "missing": ("missing", 1, None), "same": ("current", 2, 2), "newer": ("outdated", 4, 3),
        "gone": ("left_over", None, 8), "loaded": ("outdated", 5, None), "old": ("current", 6, None)}


def test_reversed_labels_are_repaired_by_majority_within_a_city(spark):
    columns = ("product_category", "customer_city", "customer_state", "quantity")
    rows = [("toys", "a", "AP", 1), ("toys", "a", "AP", 2), ("syot", "a", "PA", 3),
            ("toys", "b", "PA", 4), ("abba", None, "PA", 5), ("on", "b", "MT", 6), ("no", "b", None, 7)]
    typed = spark.createDataFrame(
        [tuple(dict(zip(columns, map(str, r)) if None not in r else
                    {c: None if v is None else str(v) for c, v in zip(columns, r)}).get(c)
               for c in ORDER_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in ORDER_COLUMNS))
    repairs = label_repairs.find_reversed_labels(typed)
    assert {tuple(r) for r in repairs.collect()} == {
        ("product_category", None, "syot", "toys", 1), ("customer_state", "a", "PA", "AP", 1)}
    fixed = {int(r["quantity"]): (r["product_category"], r["customer_state"])
             for r in label_repairs.repair_labels(typed, repairs).collect()}
    assert fixed == {1: ("toys", "AP"), 2: ("toys", "AP"), 3: ("toys", "AP"), 4: ("toys", "PA"),
                     5: ("abba", "PA"), 6: ("on", "MT"), 7: ("no", None)}


def elasticity(spark, months):
    """``months``: number of lines and their price in each month of a year, from January."""
    rows = [("toys", price, dt.datetime(2017, month, 5)) for month, (n, price) in enumerate(months, 1)
            for _ in range(n)]
    fact = spark.createDataFrame(rows, "product_category string, price_MRP string, order_ts timestamp_ntz")
    return [tuple(r)[3:] for r in price_response.category_price_elasticity(fact).orderBy("month").collect()]


def test_price_response(spark):
    # Twice the price halves the lines and half of it doubles them; months beside the gap don't count.
    got = elasticity(spark, [(8, "10"), (4, "20"), (8, "10"), (0, ""), (1, "12,005")])
    assert [r[:1] + r[2:3] for r in got] == [(8, None), (4, -4), (8, 4), (0, -8), (1, 1)]
    assert [r[1] and str(r[1]) for r in got] == ["10.00", "20.00", "10.00", None, "12.01"]
    assert all(r[3] == pytest.approx(-1.0) for r in got)


@pytest.mark.parametrize("months", [[(2, "10"), (4, "20")], [(2, "10"), (4, "10"), (3, "10")],
                                    [(2, "10"), (0, ""), (4, "20"), (0, ""), (4, "10")]])
def test_no_response_without_price_changes(spark, months):
    assert {r[3] for r in elasticity(spark, months)} == {None}
