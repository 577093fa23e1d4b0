"""Jobs: each reads the tables under a root folder and returns one result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls, ``job(spark, root)``; the functions
they call take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import (
    approximate,
    audits,
    bucket_audit,
    calendar,
    catalog_clusters,
    catalog_reports,
    csv_tables,
    customers,
    exports,
    incremental,
    label_repairs,
    landing_jobs,
    market_basket,
    models,
    order_tables,
    places,
    price_response,
    refresh,
    reports,
    repurchase,
    revisions,
    sales_tables,
    trends,
)
from shoplens.schemas import CATALOG_COLUMNS, ID_COLUMNS
from shoplens.session import scratch_dir, written_table
from shoplens.sources import landing as landing_source
from shoplens.sources import listings
from shoplens.sources.tables import (
    read_landing_files,
    read_object_listings,
    read_order_lines,
    read_product_records,
)


def _fact_and_catalog(spark: SparkSession, root: str,
                      *fields: str) -> tuple[DataFrame, DataFrame]:
    """The fact (with each line's ``order_ts`` for time-based reports) and the catalog, both with
    the catalog ``fields`` that a report needs besides the product id.

    The catalog is written before the join: with its aggregate in the same plan, adaptive
    execution could not split the partition of a hot product."""
    catalog = written_table(sales_tables.dedup_catalog(read_product_records(spark, root),
                                                       ["objectID", *fields]), "catalog")
    fact = sales_tables.build_fact(read_order_lines(spark, root), catalog, with_time=True)
    return fact, catalog


# -- tables ------------------------------------------------------------------------------------

def type_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_tables.type_order_lines(read_order_lines(spark, root))


def normalize_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_tables.normalize_timestamps(read_order_lines(spark, root))


def coerce_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_tables.coerce_amounts(read_order_lines(spark, root))


def fix_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_tables.fix_order_status(read_order_lines(spark, root))


def dedup_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_tables.dedup_catalog(read_product_records(spark, root))


def filter_known_products_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_tables.filter_known_products(read_order_lines(spark, root),
                                              read_product_records(spark, root))


def fact_job(spark: SparkSession, root: str) -> DataFrame:
    return _fact_and_catalog(spark, root, *(c for c in CATALOG_COLUMNS if c != "objectID"))[0] \
        .select(*sales_tables.FACT_COLUMNS)


# -- the eleven reports ------------------------------------------------------------------------

def _report(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        fact, catalog = _fact_and_catalog(spark, root, *reports.CATALOG_FIELDS.get(name, ()))
        if name in reports.BY_PRODUCT:
            fact = sales_tables.type_order_lines(read_order_lines(spark, root))
        return reports.REPORTS[name](fact, catalog)
    job.__name__ = f"{name}_job"
    job.__doc__ = f"The {name.replace('_', ' ')} report from the tables under ``root``."
    return job


top_products_job = _report("top_products")
top_categories_job = _report("top_categories")
top_customers_by_orders_job = _report("top_customers_by_orders")
top_customers_by_spend_job = _report("top_customers_by_spend")
top_customers_by_spend_decimal_comma_job = _report("top_customers_by_spend_decimal_comma")
top_product_ratings_job = _report("top_product_ratings")
payment_type_counts_job = _report("payment_type_counts")
top_cities_job = _report("top_cities")
order_status_share_job = _report("order_status_share")
top_product_weights_job = _report("top_product_weights")
monthly_sales_job = _report("monthly_sales")


# -- calendar, customer, place and catalog reports ---------------------------------------------



def _typed(spark: SparkSession, root: str) -> DataFrame:
    return sales_tables.type_order_lines(read_order_lines(spark, root), with_time=True)


def category_monthly_sales_job(spark, root):
    return calendar.category_monthly_sales(_fact_and_catalog(spark, root)[0])


def average_order_value_by_month_job(spark, root):
    return calendar.average_order_value_by_month(_typed(spark, root))


def basket_size_distribution_job(spark, root):
    return calendar.basket_size_distribution(_typed(spark, root))


def rolling_category_sales_job(spark, root):
    return calendar.rolling_category_sales(_fact_and_catalog(spark, root)[0])


def product_rank_in_category_job(spark, root):
    return calendar.product_rank_in_category(_fact_and_catalog(spark, root)[0])


def top_products_per_month_job(spark, root):
    return calendar.top_products_per_month(_fact_and_catalog(spark, root)[0])


def pareto_product_classes_job(spark, root):
    return calendar.pareto_product_classes(
        _typed(spark, root), sales_tables.catalog_keys(read_product_records(spark, root)))


def status_by_month_job(spark, root):
    return calendar.status_by_month(_fact_and_catalog(spark, root)[0])


def weekday_hour_heatmap_job(spark, root):
    return calendar.weekday_hour_heatmap(_fact_and_catalog(spark, root)[0])


def late_order_lines_job(spark, root):
    return calendar.late_order_lines(read_order_lines(spark, root))


def customer_order_summary_job(spark, root):
    return customers.customer_order_summary(_typed(spark, root))


def rfm_scores_job(spark, root):
    return customers.rfm_scores(_typed(spark, root), read_order_lines(spark, root))


def customer_cohort_retention_job(spark, root):
    return customers.customer_cohort_retention(_typed(spark, root))


def new_vs_returning_customers_job(spark, root):
    return customers.new_vs_returning_customers(_typed(spark, root))


def customer_running_spend_job(spark, root):
    return customers.customer_running_spend(_typed(spark, root))


def seller_monthly_trend_job(spark, root):
    return trends.seller_monthly_trend(_fact_and_catalog(spark, root)[0])


def repeat_purchase_interval_job(spark, root):
    return trends.repeat_purchase_interval(_typed(spark, root))


def city_sales_normalized_job(spark, root):
    return places.city_sales_normalized(_fact_and_catalog(spark, root)[0])


def payment_mix_by_state_job(spark, root):
    return places.payment_mix_by_state(_fact_and_catalog(spark, root)[0])


def state_to_state_flows_job(spark, root):
    return places.state_to_state_flows(_fact_and_catalog(spark, root)[0])


def installment_distribution_job(spark, root):
    return places.installment_distribution(_fact_and_catalog(spark, root)[0])


def seller_performance_job(spark, root):
    return places.seller_performance(_fact_and_catalog(spark, root)[0])


def category_level_rollup_job(spark, root):
    return catalog_reports.category_level_rollup(_fact_and_catalog(spark, root, "categories")[0])


def products_never_sold_job(spark, root):
    catalog = sales_tables.dedup_catalog(read_product_records(spark, root))
    return catalog_reports.products_never_sold(catalog, read_order_lines(spark, root))


def orders_missing_product_job(spark, root):
    return catalog_reports.orders_missing_product(read_order_lines(spark, root),
                                                  read_product_records(spark, root))


def price_band_sales_job(spark, root):
    return catalog_reports.price_band_sales(_fact_and_catalog(spark, root, "price_range")[0])


def free_shipping_share_job(spark, root):
    return catalog_reports.free_shipping_share(_fact_and_catalog(spark, root, "free_shipping")[0])


def catalog_field_profile_job(spark, root):
    return catalog_reports.catalog_field_profile(read_product_records(spark, root))


def catalog_conflicts_job(spark, root):
    return catalog_reports.catalog_conflicts(read_product_records(spark, root))


def product_name_collisions_job(spark, root):
    catalog = sales_tables.dedup_catalog(read_product_records(spark, root))
    return catalog_reports.product_name_collisions(catalog)


def category_path_mismatches_job(spark, root):
    return catalog_reports.category_path_mismatches(read_product_records(spark, root))


def validate_order_lines_job(spark, root):
    """Write the breaking lines with their rules to a quarantine table, then count them."""
    quarantine = scratch_dir(spark, "quarantine")
    audits.write_quarantine(read_order_lines(spark, root), quarantine)
    # The counts come from the written quarantine, so the lines are checked once.
    return audits.count_breaks(spark.read.parquet(quarantine))


def duplicate_order_lines_job(spark, root):
    return audits.duplicate_order_lines(read_order_lines(spark, root))


# -- landed files and bucket listings ------------------------------------------------------------



def scan_orders_csv_job(spark, root):
    return landing_source.scan_orders_csv(read_landing_files(spark, root))


def scan_products_json_job(spark, root):
    return landing_source.scan_products_json(read_landing_files(spark, root))


def scan_rejects_job(spark, root):
    return landing_source.scan_rejects(read_landing_files(spark, root))


def ingest_landing_orders_job(spark, root):
    """Report rejects, write the current order lines table and return it as written."""
    landing = read_landing_files(spark, root)
    out = scratch_dir(spark, "current-orders")
    landing_source.scan_rejects(landing).write.mode("errorifexists").parquet(f"{out}/rejects")
    (landing_jobs.current_order_lines(read_order_lines(spark, root), landing)
     .write.mode("errorifexists").parquet(f"{out}/order_lines"))
    return spark.read.parquet(f"{out}/order_lines")


def refresh_catalog_from_drops_job(spark, root):
    """Report malformed drops, write the refreshed catalog and return it as written."""
    landing = read_landing_files(spark, root)
    out = scratch_dir(spark, "current-catalog")
    landing_source.scan_rejects(landing).write.mode("errorifexists").parquet(f"{out}/rejects")
    (landing_jobs.refresh_catalog_from_drops(read_product_records(spark, root), landing)
     .write.mode("errorifexists").parquet(f"{out}/catalog"))
    return spark.read.parquet(f"{out}/catalog")


def late_file_alerts_job(spark, root):
    """Emit the alerts into a fresh alert log and return the log."""
    return landing_jobs.emit_new_alerts(read_order_lines(spark, root),
                                        read_landing_files(spark, root),
                                        scratch_dir(spark, "alerts"))


def catalog_history_scd2_job(spark, root):
    """Write the catalog history table (a first run over all drops) and return it."""
    return landing_jobs.update_catalog_history(read_product_records(spark, root),
                                               read_landing_files(spark, root),
                                               scratch_dir(spark, "catalog-history"))


def list_source_files_job(spark, root):
    return listings.list_source_files(read_object_listings(spark, root))


def sync_bucket_objects_job(spark, root):
    return listings.sync_bucket_objects(read_object_listings(spark, root))


def object_change_history_job(spark, root):
    return listings.object_change_history(read_object_listings(spark, root))


# -- baskets, clusters and sketches ---------------------------------------------------------------



def product_copurchase_pairs_job(spark, root):
    return market_basket.product_copurchase_pairs(read_order_lines(spark, root))


def association_rules_job(spark, root):
    return market_basket.association_rules(read_order_lines(spark, root))


def frequent_itemsets_job(spark, root):
    return market_basket.frequent_itemsets(read_order_lines(spark, root))


def product_duplicate_clusters_job(spark, root):
    return catalog_clusters.product_duplicate_clusters(read_product_records(spark, root))


def approx_monthly_customers_job(spark, root):
    return approximate.approx_monthly_customers(_typed(spark, root))


def approx_top_products_job(spark, root):
    return approximate.approx_top_products(_typed(spark, root))


def approx_payment_quantiles_job(spark, root):
    return approximate.approx_payment_quantiles(_typed(spark, root))


# -- models ------------------------------------------------------------------------------------



def rating_prediction_job(spark, root):
    return models.rating_prediction(_typed(spark, root))


def customer_segments_job(spark, root):
    return models.customer_segments(_typed(spark, root), read_order_lines(spark, root))


def category_demand_forecast_job(spark, root):
    return models.category_demand_forecast(_typed(spark, root))


def product_recommendations_job(spark, root):
    return models.product_recommendations(_fact_and_catalog(spark, root)[0])


# -- publishing, exports and incremental refresh -----------------------------------------------



def build_sales_tables_job(spark, root):
    """Build and publish catalog, orders and fact; return the published fact."""
    return refresh.publish_sales_tables(spark, read_order_lines(spark, root),
                                        read_product_records(spark, root),
                                        scratch_dir(spark, "sales-tables"))


def refresh_reports_job(spark, root):
    return refresh.refresh_reports(spark, read_order_lines(spark, root),
                                   read_product_records(spark, root),
                                   scratch_dir(spark, "reports"))


def export_catalog_csv_job(spark, root):
    catalog = sales_tables.dedup_catalog(read_product_records(spark, root))
    return exports.export_and_read_back(catalog, scratch_dir(spark, "catalog-csv"))


def export_fact_csv_job(spark, root):
    return exports.export_and_read_back(fact_job(spark, root), scratch_dir(spark, "fact-csv"))


def scan_table_csv_job(spark, root):
    """Export the known order lines and the catalog, reload both without a schema, write them again
    in the types found, and return the profile of all their columns."""
    lines, records = read_order_lines(spark, root), read_product_records(spark, root)
    tables = {"orders": sales_tables.filter_known_products(lines, records),
              "catalog": sales_tables.dedup_catalog(records)}
    profiles = []
    for name, table in tables.items():
        out = scratch_dir(spark, f"{name}-csv")
        exports.export(table, out)
        text = csv_tables.read_text_table(spark, exports.current_folder(spark, out))
        profile = written_table(csv_tables.profile_columns(
            text, text=ID_COLUMNS, number=["price"]), f"{name}-profile")
        written_table(csv_tables.with_types(text, profile), f"{name}-typed")
        profiles.append(profile.select(F.lit(name).alias("table_name"), "column_name", "row_count",
                                       "nulls", "inferred_type"))
    return profiles[0].unionByName(profiles[1])


def split_order_tables_job(spark, root):
    """Write orders, items and payments as tables and return the orders."""
    typed = sales_tables.type_order_lines(read_order_lines(spark, root))
    return order_tables.split_order_tables(spark, typed, scratch_dir(spark, "order-tables"))


def order_status_history_job(spark, root):
    """Write the status history of all orders and return it."""
    return written_table(revisions.order_status_history(
        read_order_lines(spark, root), read_landing_files(spark, root)), "order-status-history")


def monthly_sales_revisions_job(spark, root):
    return revisions.monthly_sales_revisions(read_order_lines(spark, root),
                                             read_landing_files(spark, root))


def landing_version_diff_job(spark, root):
    return revisions.landing_version_diff(read_order_lines(spark, root),
                                          read_landing_files(spark, root))


def audit_bucket_load_job(spark, root):
    return bucket_audit.audit_bucket_load(
        read_object_listings(spark, root), read_order_lines(spark, root),
        read_product_records(spark, root), read_landing_files(spark, root))


def repair_reversed_labels_job(spark, root):
    """Write all order lines with reversed labels repaired, and return the repairs."""
    typed = sales_tables.type_order_lines(read_order_lines(spark, root))
    repairs = written_table(label_repairs.find_reversed_labels(typed), "label-repairs")
    written_table(label_repairs.repair_labels(typed, repairs), "repaired-lines")
    return repairs


def category_price_elasticity_job(spark, root):
    return price_response.category_price_elasticity(_fact_and_catalog(spark, root)[0])


def repurchase_prediction_job(spark, root):
    return repurchase.repurchase_prediction(_typed(spark, root))


def refresh_after_drops_job(spark, root):
    return incremental.refresh_after_drops(spark, read_order_lines(spark, root),
                                           read_product_records(spark, root),
                                           read_landing_files(spark, root),
                                           scratch_dir(spark, "incremental"))
