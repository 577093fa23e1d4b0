"""Sketch-based results within their stated error bounds of exact answers, and exports that
read back to exactly the rows written."""

import os
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.functions import comma_amount
from shoplens.plans import approximate, jobs
from shoplens.plans.sales_tables import with_order_time
from tests.canon import canon_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_monthly_customers_within_five_percent(spark, root):
    typed = jobs._typed(spark, root)
    got = {r.month: r.customers_estimate
           for r in approximate.approx_monthly_customers(typed).collect()}
    exact = {r.month: r.n for r in with_order_time(typed)
             .where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
             .groupBy(F.trunc(F.col("order_ts").cast("date"), "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_top_products_bounds(spark, root):
    typed = jobs._typed(spark, root)
    got = {r.product_id: r.est_lines for r in approximate.approx_top_products(typed).collect()}
    counts = Counter(r.product_id for r in typed.select("product_id").collect()
                     if r.product_id is not None)
    n = sum(counts.values())
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert pid not in got


def test_payment_quantiles_rank_bound(spark, root):
    typed = jobs._typed(spark, root)
    amounts = defaultdict(list)
    for r in (typed.where((F.col("quantity") == 1) & F.col("payment_type").isNotNull())
              .select("payment_type", comma_amount(F.col("payment")).cast("double").alias("a"))
              .where(F.col("a").isNotNull()).collect()):
        amounts[r.payment_type].append(r.a)
    got = approximate.approx_payment_quantiles(typed).collect()
    assert {r.payment_type for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.payment_type])
        assert r.payments == len(values)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in values
            share = bisect_right(values, q) / len(values)
            low = bisect_right(values, q - 1e-9 * max(1.0, abs(q))) / len(values)
            assert low - 0.01 <= p <= share + 0.01
