"""Landed file parsing against a plain-Python reading of the same bodies, on invented files and
on the landing table of the smallest folder."""

import csv
import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import types as T

from shoplens.schemas import CATALOG_COLUMNS, ORDER_COLUMNS
from shoplens.plans import landing_jobs, revisions
from shoplens.sources import tables
from tests.canon import canon_rows

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("generation", T.LongType()), T.StructField("body", T.StringType())])

HEADER = ";".join(ORDER_COLUMNS)


def _row(**over):
    vals = {c: f"{c}_v" for c in ORDER_COLUMNS}
    vals.update(over)
    return vals


def _line(vals, cols=ORDER_COLUMNS):
    return ";".join(vals.get(c, "") for c in cols)


def _t(h):
    return dt.datetime(2019, 1, 2, h, 0, tzinfo=dt.timezone.utc)


# Invented landed files covering the awkward cases of the export.
REORDERED = list(reversed(ORDER_COLUMNS)) + ["coupon_code"]
FILES = [
    ("orders/2018/7/a.csv", _t(1), 1, HEADER + "\n" + _line(_row(order_id="old")) + "\n"),
    ("orders/2018/7/a.csv", _t(2), 2,  # a correction: replaces version 1
     "\ufeff" + HEADER + "\r\n" + _line(_row(order_id="new", payment='"1;5"')) + "\r\n\r\n"
     + _line(_row(order_id="x2")) + "\r\n"),
    ("orders/2018/8/b.csv", _t(3), 3,
     ";".join(REORDERED) + "\n" + _line(_row(order_id="r1", coupon_code="C"), REORDERED) + "\n"
     + "short;row\n" + _line(_row(order_id="long"), REORDERED) + ";x;y\n"),
    ("orders/2018/9/c.csv", _t(4), 4,
     ";".join(c for c in ORDER_COLUMNS if c != "seller_state") + "\n"
     + _line(_row(order_id="m1", customer_id=""), [c for c in ORDER_COLUMNS if c != "seller_state"])),
    ("orders/2018/9/empty.csv", _t(5), 5, ""),
    ("orders/2018/9/header_only.csv", _t(5), 6, HEADER + "\n"),
    ("products/1/records.json", _t(1), 7, json.dumps([
        {"name": "A", "objectID": "p1", "price": 10, "categories": ["x", "y, z"],
         "hierarchicalCategories": {"lvl0": "x", "lvl1": "x > y, z"}, "sku": "S-1"},
        {"name": "B", "price": 2.5, "free_shipping": None, "rating": 3}])),
    ("products/2/records.json", _t(2), 8, '[{"name": "C", "objectID": "p3"'),
    ("products/3/records.json", _t(3), 9, "[]"),
    ("products/4/records.json", _t(3), 10, "   \n"),
]


@pytest.fixture(scope="module")
def files_df(spark):
    return spark.createDataFrame(FILES, LANDING_SCHEMA)


def python_orders(rows):
    """Plain-Python reading of the latest version of every '.csv' path."""
    latest = {}
    for path, at, gen, body in rows:
        if path.endswith(".csv") and (path not in latest or (at, gen) > latest[path][:2]):
            latest[path] = (at, gen, body)
    out = []
    for path, (_, _, body) in latest.items():
        if body.startswith("\ufeff"):
            body = body[1:]
        lines = [x[:-1] if x.endswith("\r") else x for x in body.split("\n")]
        header = next(csv.reader([lines[0]], delimiter=";", quotechar='"')) if lines[0] else []
        for no, line in enumerate(lines[1:], start=2):
            if not line.strip():
                continue
            fields = next(csv.reader([line], delimiter=";", quotechar='"'))
            rec = []
            for c in ORDER_COLUMNS:
                if c in header and header.index(c) < len(fields):
                    v = fields[header.index(c)]
                    rec.append(v if v != "" else None)
                else:
                    rec.append(None)
            out.append(tuple(rec) + (path, no))
    return out


def python_products(rows):
    latest = {}
    for path, at, gen, body in rows:
        if path.endswith(".json") and (path not in latest or (at, gen) > latest[path][:2]):
            latest[path] = (at, gen, body)
    out = []
    for path, (_, _, body) in latest.items():
        try:
            arr = json.loads(body)
        except ValueError:
            continue
        if not isinstance(arr, list) or not all(isinstance(x, dict) for x in arr):
            continue
        for pos, rec in enumerate(arr):
            vals = []
            for c in CATALOG_COLUMNS:
                v = rec.get(c)
                if c == "hierarchicalCategories" and v is not None:
                    v = tuple(v.get(f"lvl{i}") for i in range(4))
                if c == "price" and v is not None:
                    v = float(v)
                vals.append(v)
            extra = {k: json.dumps(v, separators=(",", ":")) for k, v in rec.items()
                     if k not in CATALOG_COLUMNS}
            out.append(tuple(vals) + (extra, path, pos))
    return out


def test_reading_files_from_storage(spark, tmp_path):
    # An invented bucket copy: two order files (one with its own column order) and a catalog.
    (tmp_path / "orders" / "2018" / "7").mkdir(parents=True)
    (tmp_path / "products" / "3").mkdir(parents=True)
    (tmp_path / "orders" / "2018" / "7" / "a.csv").write_text(
        HEADER + "\n" + _line(_row(order_id="a1")) + "\n", encoding="utf-8")
    (tmp_path / "orders" / "2018" / "7" / "b.csv").write_text(
        ";".join(REORDERED) + "\n" + _line(_row(order_id="b1"), REORDERED) + "\n",
        encoding="utf-8")
    (tmp_path / "products" / "3" / "records.json").write_text(
        json.dumps([{"name": "A", "objectID": "p1"}, {"name": "B", "objectID": "p2"}]),
        encoding="utf-8")
    from shoplens.sources import files
    root = str(tmp_path)
    orders = files.read_order_files(spark, root).collect()
    assert sorted((r.order_id, r.src_file, r.customer_id) for r in orders) == [
        ("a1", "orders/2018/7/a.csv", "customer_id_v"),
        ("b1", "orders/2018/7/b.csv", "customer_id_v")]
    products = files.read_product_files(spark, root).collect()
    assert sorted((r.objectID, r.src_file, r.src_pos) for r in products) == [
        ("p1", "products/3/records.json", 0), ("p2", "products/3/records.json", 1)]
    listed = {r.path: r.size_bytes for r in files.list_objects(spark, root).collect()}
    assert listed["products/3/records.json"] == \
        (tmp_path / "products" / "3" / "records.json").stat().st_size
    assert len(listed) == 3


def carried_by_lines(df):
    """The columns that exploded lines carry. With their whole file among them, memory would grow
    with the square of the file's size."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    exploded = re.findall(r"Generate posexplode\(.*?\), \[([^\]]*)\], false, \[_pos", plan, re.S)
    assert exploded
    return {c.split("#")[0] for carried in exploded for c in carried.split(", ")}


@pytest.fixture(scope="module")
def loaded_lines(spark):
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*ORDER_COLUMNS, "src_file"]))


def test_merged_lines_do_not_carry_their_file(files_df, loaded_lines):
    merged = landing_jobs.current_order_lines(loaded_lines, files_df)
    assert carried_by_lines(merged) <= {"src_file", "_header"}


def test_compared_versions_do_not_carry_their_file(files_df, loaded_lines):
    compared = revisions.landing_version_diff(loaded_lines, files_df)
    assert carried_by_lines(compared) <= {"src_file", "generation", "_header"}


def test_loaded_lines_are_not_sorted_to_drop_replaced_files(files_df, loaded_lines):
    merged = landing_jobs.current_order_lines(loaded_lines, files_df)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+) \[src_file[^\n]*LeftAnti", plan) == ["BroadcastHashJoin"]


def test_landed_files_are_read_a_few_at_a_time(files_df, spark, tmp_path):
    files_df.write.parquet(str(tmp_path / "landing_files.parquet"))
    usual = spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    files = tables.read_landing_files(spark, str(tmp_path))
    plan = files._jdf.queryExecution().optimizedPlan()
    reader = plan.collectLeaves().head().relation().sparkSession().conf()
    assert int(reader.get("spark.sql.parquet.columnarReaderBatchSize")) == tables.FILES_PER_BATCH
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == usual
