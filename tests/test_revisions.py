"""Figures over time against rebuilding everything at each moment, and hand-made corrections."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.plans import revisions
from shoplens.plans.landing_jobs import FIRST_LOAD, current_order_lines
from shoplens.plans.sales_tables import fix_order_status, type_order_lines
from shoplens.schemas import ORDER_COLUMNS
from shoplens.sources.tables import read_landing_files, read_order_lines

LANDING = "path string, arrived_at timestamp, generation long, body string"
LINES = ", ".join(f"{c} string" for c in [*ORDER_COLUMNS, "src_file"])


def at(day, hour=0):
    return dt.datetime(2019, 1, day, hour, tzinfo=dt.timezone.utc)


def csv(*rows, columns=("order_id", "quantity", "order_status", "timestamp")):
    return "\n".join([";".join(columns), *[";".join(row) for row in rows]])


def loaded(spark, path, *rows):
    columns = ("order_id", "quantity", "order_status", "timestamp")
    return spark.createDataFrame([tuple({**dict(zip(columns, row)), "src_file": path}.get(c)
                                        for c in [*ORDER_COLUMNS, "src_file"]) for row in rows], LINES)


@pytest.fixture(scope="module")
def moments(spark, small_root):
    """The current typed lines at the first load and after each arrival, rebuilt from scratch."""
    lines, landing = read_order_lines(spark, small_root), read_landing_files(spark, small_root)
    arrivals = sorted(r[0].replace(tzinfo=dt.timezone.utc) for r in landing.where(
        "path like '%.csv'").select("arrived_at").distinct().collect())
    found = []
    for moment in [FIRST_LOAD, *arrivals]:
        current = fix_order_status(type_order_lines(
            current_order_lines(lines, landing.where(landing.arrived_at <= moment)), with_time=True))
        rows = current.where("order_id is not null").select("order_id", "order_status", "order_ts")
        found.append((moment.replace(tzinfo=None), rows.collect()))
    return found


def test_monthly_revisions_equal_rebuilt_months(spark, small_root, moments):
    expected, before = set(), Counter()
    for moment, rows in moments:
        months = Counter((r["order_ts"].year, r["order_ts"].month) for r in rows if r["order_ts"])
        expected |= {(month, moment, months[month], months[month] - before[month])
                     for month in months | before if months[month] != before[month]}
        before = months
    got = revisions.monthly_sales_revisions(read_order_lines(spark, small_root),
                                            read_landing_files(spark, small_root)).collect()
    assert len(got) == len(expected) > 36
    assert {((r[0].year, r[0].month), *r[1:]) for r in got} == expected
    assert all((r["month_end"] + dt.timedelta(1)).day == 1 for r in got)


def test_status_history_equals_rebuilt_orders(spark, small_root, moments):
    periods = defaultdict(list)  # per order: [from, to, status]
    current = {}
    for moment, rows in moments:
        counts = defaultdict(Counter)
        for r in rows:
            counts[r["order_id"]][r["order_status"]] += 1
        now = {order: min((-n, s) for s, n in c.items() if s)[1] if any(c.keys() - {None}) else None
               for order, c in counts.items()}
        for order in now.keys() | current.keys():
            if order in current and (order not in now or now[order] != current[order]):
                periods[order][-1][1] = moment
            if order in now and (order not in current or now[order] != current[order]):
                periods[order].append([moment, None, now[order]])
        current = now
    got = revisions.order_status_history(read_order_lines(spark, small_root),
                                         read_landing_files(spark, small_root)).collect()
    assert {tuple(r) for r in got} == {(order, *p) for order, ps in periods.items() for p in ps}
    assert any(r["valid_to"] for r in got)


def test_an_order_that_returns_starts_a_new_period(spark):
    lines = loaded(spark, "orders/a.csv", ("x", "1", "shipped", None), ("y", "1", "NA", None),
                   ("z", "1", "shipped", None))
    landing = spark.createDataFrame([
        ("orders/a.csv", at(2), 1, csv(("y", "1", "", ""), ("z", "1", "dereviled", ""))),
        ("orders/b.csv", at(3), 2, csv(("z", "1", "shipped", ""))),  # on a tie the smaller text stays
        ("orders/a.csv", at(4), 3, csv(("x", "1", "shipped", ""))),
        ("orders/a.csv", at(4), 4, csv(("x", "1", "shipped", ""), ("x", "2", "", ""))),
    ], LANDING)
    start = FIRST_LOAD.replace(tzinfo=None)
    two, four = (at(day).replace(tzinfo=None) for day in (2, 4))
    got = {tuple(r) for r in revisions.order_status_history(lines, landing).collect()}
    assert got == {("x", start, two, "shipped"), ("x", four, None, "shipped"),
                   ("y", start, four, None), ("z", start, two, "shipped"),
                   ("z", two, four, "delivered"), ("z", four, None, "shipped")}


def test_version_diff_counts_repeats_and_keeps_its_laws(spark):
    lines = loaded(spark, "orders/a.csv", ("x", "1", "shipped", None), ("x", "1", "shipped", None),
                   ("x", "2", "shipped", None), (None, None, "lost", None))
    landing = spark.createDataFrame([
        # One of two equal lines stays, the other changes; one line goes, one without ids changes.
        ("orders/a.csv", at(2), 1, csv(("x", "1", "shipped", ""), ("x", "1", "delivered", ""),
                                       ("", "", "found", ""), ("new", "1", "", ""))),
        ("orders/a.csv", at(3), 2, ""),
        ("orders/a.csv", at(3), 3, csv(("x", "1", "shipped", ""))),
        ("orders/a.csv", at(3), 3, csv(("x", "1", "shipped", ""))),  # a copy of the same version
        ("orders/only.csv", at(3), 4, csv(("x", "1", "shipped", ""))),
        ("products/a.json", at(3), 5, "[]"),
    ], LANDING)
    got = {r["generation"]: tuple(r)[2:] for r in
           revisions.landing_version_diff(lines, landing).collect()}
    assert got == {1: (None, 1, 1, 2, 1), 2: (1, 0, 4, 0, 0), 3: (2, 1, 0, 0, 0)}


@pytest.mark.parametrize("compare", [
    revisions.landing_version_diff,
    lambda lines, landing: revisions.count_changes(lines, landing, {"order_id": F.col("order_id")}),
])
def test_loaded_lines_meet_their_versions_in_place(spark, small_root, compare):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        compared = compare(read_order_lines(spark, small_root), read_landing_files(spark, small_root))
        plan = compared._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, usual)
    assert re.findall(r"(\w+Join) \[src_file", plan) == ["BroadcastHashJoin"]
