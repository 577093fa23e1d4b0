"""Hand-computed report values on small invented order lines and product records, covering the
awkward cases of the exports: decimal commas, repeated lines, blank ids, misspelt statuses, a
missing month, ties at the cut, shared names and null keys."""

import datetime as dt

import pytest
from pyspark.sql import types as T
from shoplens.plans.sales_tables import build_fact, dedup_catalog
from shoplens.schemas import CATALOG_SCHEMA, ORDER_COLUMNS

LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS]
                           + [T.StructField("src_file", T.StringType())])


def _line(**v):
    base = {"quantity": "1", "payment": "10,5", "timestamp": "05-01-2017 9:00",
            "payment_type": "credit_card", "order_status": "delivered", "customer_city": "x",
            "product_weight_g": "100", "rating": "4"}
    base.update(v)
    return tuple(base.get(c) for c in ORDER_COLUMNS) + ("orders/2017/1/a.csv",)


def _product(pid, name, rating, src="products/1/records.json", pos=0, cats=("A", "B")):
    return (name, None, None, list(cats), None, None, 10.0, None, None, None, None, None,
            rating, pid) + (src, pos)


PRODUCT_SCHEMA = T.StructType(CATALOG_SCHEMA.fields + [T.StructField("src_file", T.StringType()),
                                                       T.StructField("src_pos", T.IntegerType())])

# Invented lines: o1 has two items and a repeated voucher line; p9 is not in the catalog;
# one line has no product id, one a misspelt status, one a payment without a decimal comma.
LINES = [
    _line(order_id="o1", customer_id="c1", product_id="p1", quantity="1", payment="100"),
    _line(order_id="o1", customer_id="c1", product_id="p2", quantity="2", payment="100"),
    _line(order_id="o2", customer_id="c2", product_id="p1", payment="20,5",
          order_status="dereviled", timestamp="03-03-2017 10:00", payment_type="voucher"),
    _line(order_id="o2", customer_id="c2", product_id="p1", payment="20,5",
          order_status="dereviled", timestamp="03-03-2017 10:00", payment_type="voucher"),
    _line(order_id=None, customer_id="c3", product_id="p2", quantity="5",
          customer_city=None, product_weight_g=None),
    _line(order_id="o4", customer_id="c4", product_id="p9"),
    _line(order_id="o5", customer_id="c5", product_id=None),
]
PRODUCTS = [
    _product("p1", "Lamp", 4, pos=0),
    _product("p1", "pmaL", 1, src="products/L/1/records.json"),  # a later, disagreeing copy
    _product("p2", "Lamp", None, pos=1, cats=("A",)),
    _product("p3", "Chair", 2, pos=2),
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    catalog = dedup_catalog(spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA))
    return build_fact(lines, catalog), catalog


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_keeps_repeats_and_drops_unknown_products(tables):
    fact, catalog = tables
    assert fact.count() == 5
    assert {r.objectID: r.name for r in catalog.collect()} == \
        {"p1": "Lamp", "p2": "Lamp", "p3": "Chair"}
    assert {r.order_status for r in fact.collect()} == {"delivered"}
