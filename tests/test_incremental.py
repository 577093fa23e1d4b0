"""Streaming and incremental jobs against a full rebuild from the same files: run once, run
after every arrival, and stop and restart between arrivals."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.plans import incremental, landing_jobs
from shoplens.plans.sales_tables import build_fact, dedup_catalog
from shoplens.session import scratch_dir
from shoplens.sources.tables import FILES_PER_BATCH
from tests.canon import canon_rows


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return tuple(spark.read.parquet(f"{root}/{name}.parquet")
                 for name in ("order_lines", "product_records", "landing_files"))


def _chunks(landing, n):
    ordered = landing.withColumn("_c", F.ntile(n).over(Window.orderBy("arrived_at",
                                                                        "generation")))
    return [ordered.where(F.col("_c") == i).drop("_c") for i in range(1, n + 1)]


def _drops(spark, landing, n):
    folder = scratch_dir(spark, "test-drops")
    for part in _chunks(landing, n):
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_refresh_after_drops_equals_full_rebuild_at_every_step(spark, tables):
    lines, records, landing = tables
    state = scratch_dir(spark, "test-incremental")
    seen = None
    for part in _chunks(landing, 3):
        seen = part if seen is None else seen.unionByName(part)
        got = incremental.refresh_after_drops(spark, lines, records, seen, state)
        want = build_fact(landing_jobs.current_order_lines(lines, seen),
                          landing_jobs.refresh_catalog_from_drops(records, seen))
        assert canon_rows(got.collect()) == canon_rows(want.collect())
    # A rerun with nothing new changes nothing.
    again = incremental.refresh_after_drops(spark, lines, records, landing, state)
    assert canon_rows(again.collect()) == canon_rows(got.collect())


def test_catalog_history_ends_in_the_current_catalog(spark, tables):
    _, records, landing = tables
    hist = landing_jobs.catalog_history_scd2(records, landing)
    open_rows = hist.where(F.col("valid_to").isNull()).select("objectID", "name", "price")
    current = landing_jobs.refresh_catalog_from_drops(records, landing) \
        .select("objectID", "name", "price")
    assert canon_rows(open_rows.collect()) == canon_rows(current.collect())
    overlaps = (hist.alias("a").join(hist.alias("b"), "objectID")
                .where((F.col("a.valid_from") < F.col("b.valid_from"))
                       & (F.col("a.valid_to").isNull()
                          | (F.col("a.valid_to") > F.col("b.valid_from")))))
    assert overlaps.count() == 0


def test_alerts_are_emitted_once(spark, tables):
    lines, _, landing = tables
    log = scratch_dir(spark, "test-alerts")
    first = landing_jobs.emit_new_alerts(lines, landing, log).count()
    again = landing_jobs.emit_new_alerts(lines, landing, log)
    assert again.count() == first == landing_jobs.late_file_alerts(lines, landing).count()
    assert again.select("generation").distinct().count() == first


def test_catalog_history_updates_match_a_full_rebuild(spark, tables):
    _, records, landing = tables
    state = scratch_dir(spark, "test-history")
    seen = None
    for part in _chunks(landing, 3):
        seen = part if seen is None else seen.unionByName(part)
        got = landing_jobs.update_catalog_history(records, seen, state)
        want = landing_jobs.catalog_history_scd2(records, seen)
        assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_refresh_stopped_halfway_catches_up_with_later_files(spark, tables, monkeypatch):
    lines, records, landing = tables
    state = scratch_dir(spark, "test-stopped-refresh")
    first, second, third = _chunks(landing, 3)
    incremental.refresh_after_drops(spark, lines, records, first, state)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "build_fact", stop)
        with pytest.raises(InterruptedError):
            incremental.refresh_after_drops(spark, lines, records, first.unionByName(second), state)
    seen = first.unionByName(second).unionByName(third)
    got = incremental.refresh_after_drops(spark, lines, records, seen, state)
    want = build_fact(landing_jobs.current_order_lines(lines, seen),
                      landing_jobs.refresh_catalog_from_drops(records, seen))
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_catalog_history_can_start_before_any_product_file_lands(spark, tables):
    _, records, landing = tables
    state = scratch_dir(spark, "test-early-history")
    orders_only = landing.where(F.col("path").endswith(".csv"))
    landing_jobs.update_catalog_history(records, orders_only, state)
    got = landing_jobs.update_catalog_history(records, landing, state)
    want = landing_jobs.catalog_history_scd2(records, landing)
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def _stopping(real, times=1):
    """``real``, but the first calls stop the job before they do anything."""
    left = [times]

    def call(*args, **kwargs):
        if left[0]:
            left[0] -= 1
            raise InterruptedError("stopped for the test")
        return real(*args, **kwargs)
    return call
