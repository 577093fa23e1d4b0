"""Physical plan checks: no cartesian or nested-loop joins, no row-at-a-time Python, pruned
scans, and group limits for top-k per group."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import joins
from shoplens.plans import  jobs

PLANNED = [
    "fact_job", "top_products_job", "top_categories_job", "top_customers_by_orders_job",
    "top_customers_by_spend_job", "top_product_ratings_job", "payment_type_counts_job",
    "top_cities_job", "order_status_share_job", "top_product_weights_job", "monthly_sales_job",
    "category_monthly_sales_job", "pareto_product_classes_job", "rfm_scores_job",
    "customer_cohort_retention_job", "customer_running_spend_job", "city_sales_normalized_job",
    "product_copurchase_pairs_job", "association_rules_job", "sync_bucket_objects_job",
    "ingest_landing_orders_job", "catalog_history_scd2_job", "late_file_alerts_job",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cross_joins_or_row_udfs(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan, f"{name}: {node}"
    if name != "city_sales_normalized_job":
        assert "ArrowEvalPython" not in plan


def _scan(plan: str, table: str) -> str:
    """What the plan reads of a table: its columns."""
    found = [line for line in plan.splitlines() if table in line]
    return found[0].split("ReadSchema:")[-1] if found else ""


@pytest.mark.parametrize("name, used, unused", [
    ("top_customers_by_orders", ["objectID"], ["description", "name", "categories"]),
    ("top_categories", ["objectID", "categories"], ["description", "name"]),
])
def test_report_reads_only_needed_columns(spark, small_root, monkeypatch, name, used, unused):
    """Of the order lines, and of the catalog, which is written first with what the report uses."""
    catalog_plans = []
    write = jobs.written_table
    monkeypatch.setattr(jobs, "written_table",
                        lambda df, table: catalog_plans.append(_plan(df)) or write(df, table))
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small_root))
    order_scan = _scan(plan, "order_lines.parquet")
    assert "product_id" in order_scan and "payment_type" not in order_scan
    record_scan = _scan(catalog_plans[0], "product_records.parquet")
    assert all(c in record_scan for c in used) and not any(c in record_scan for c in unused)


@pytest.fixture(scope="module")
def many_files(spark, small_root, tmp_path_factory):
    """Order lines in 24 files, half of them of one product, and settings that show the skew."""
    root = str(tmp_path_factory.mktemp("skewed"))
    lines = spark.read.parquet(f"{small_root}/order_lines.parquet")
    records = spark.read.parquet(f"{small_root}/product_records.parquet")
    hot = records.where("objectID is not null").first()["objectID"]
    skewed = lines.withColumn("product_id", F.when(F.rand(1) < 0.5, hot).otherwise(F.col("product_id")))
    skewed.repartition(24).write.parquet(f"{root}/order_lines.parquet")
    records.write.parquet(f"{root}/product_records.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500b"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield root
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("name", ["fact", "filter_known_products", "payment_type_counts",
                                  "top_categories"])
def test_lines_of_a_hot_product_are_split(spark, many_files, name):
    result = getattr(jobs, f"{name}_job")(spark, many_files)
    result.collect()
    assert "skew=true" in _plan(result)


def test_top_per_month_limits_groups_before_the_window(spark, small_root):
    assert "WindowGroupLimit" in _plan(jobs.top_products_per_month_job(spark, small_root))


@pytest.mark.parametrize("name", ["late_file_alerts_job", "catalog_history_scd2_job",
                                  "monthly_sales_job", "weekday_hour_heatmap_job"])
def test_results_do_not_depend_on_the_session_time_zone(spark, small_root, name):
    from tests.canon import canon_rows
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(canon_rows([tuple(r) for r in
                                       getattr(jobs, name)(spark, small_root).collect()]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
