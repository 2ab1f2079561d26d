"""Runnable reports over a folder of source tables.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
source tables as Parquet: ``txn_bronze`` (raw sales rows), ``txn_csv_lines``
(landed drop-file lines) and ``kpi_collections`` (the document store as the
last export left it).  Reports on customers and products read ``orders``,
``lineitem``, ``part``, ``customer`` and ``events``.  Most reports are lazy DataFrames; the ones that
publish tables or write layers run their jobs first and write below the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.operators import baskets, cleaning, customers, events, kpis, models, quality, questions, redeliveries, seasonality, spellings, statistics
from salesforge.operators.export import detail_extract as _detail_extract
from salesforge.plans import layers
from salesforge.schema import CATEGORY, GOLD_CATEGORY, SQL_DATABASE
from salesforge.session import new_run_dir
from salesforge.sources import catalog, documents, drops
from salesforge.streaming import arrivals
from salesforge.streaming import drops as drop_stream
from salesforge.streaming import events as event_stream

BRONZE_TABLE = "txn_bronze"
LINES_TABLE = "txn_csv_lines"
STORE_TABLE = "kpi_collections"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales rows."""
    return spark.read.parquet(table_path(data_dir, BRONZE_TABLE))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales rows cleaned into Silver rows (lazy)."""
    return cleaning.clean_sales(bronze(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed drop-file lines."""
    return spark.read.parquet(table_path(data_dir, LINES_TABLE))


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document store before an export."""
    return spark.read.parquet(table_path(data_dir, STORE_TABLE))


# KPIs over Silver rows.

def sales_by_category(spark, data_dir):
    return kpis.sales_by_category(silver(spark, data_dir))


def total_sales(spark, data_dir):
    return kpis.total_sales(silver(spark, data_dir))


def top_categories_by_units(spark, data_dir):
    return kpis.top_categories_by_units(silver(spark, data_dir))


def marketing_correlation(spark, data_dir):
    return kpis.marketing_correlation(silver(spark, data_dir))


def correlation_strength(spark, data_dir):
    return kpis.correlation_strength(silver(spark, data_dir))


def sales_by_customer(spark, data_dir):
    return kpis.sales_by_customer(silver(spark, data_dir))


def average_ticket(spark, data_dir):
    return kpis.average_ticket(silver(spark, data_dir))


def category_revenue_share(spark, data_dir):
    return kpis.category_revenue_share(silver(spark, data_dir))


def discount_by_segment(spark, data_dir):
    return kpis.discount_by_segment(silver(spark, data_dir))


def dataset_summary(spark, data_dir):
    return kpis.dataset_summary(silver(spark, data_dir))


# Time and mix analytics.

def monthly_category_sales(spark, data_dir):
    return seasonality.monthly_category_sales(silver(spark, data_dir))


def yearly_monthly_seasonality(spark, data_dir):
    return seasonality.yearly_monthly_seasonality(silver(spark, data_dir))


def weekday_seasonality(spark, data_dir):
    return seasonality.weekday_seasonality(silver(spark, data_dir))


def average_ticket_by_month(spark, data_dir):
    return seasonality.average_ticket_by_month(silver(spark, data_dir))


def top_categories_per_month(spark, data_dir):
    return seasonality.top_categories_per_month(silver(spark, data_dir))


def daily_revenue_moving_avg(spark, data_dir):
    return seasonality.daily_revenue_moving_avg(silver(spark, data_dir))


def cumulative_units_by_category(spark, data_dir):
    return seasonality.cumulative_units_by_category(silver(spark, data_dir))


def yoy_category_growth(spark, data_dir):
    return seasonality.yoy_category_growth(silver(spark, data_dir))


def segment_share_by_category(spark, data_dir):
    return seasonality.segment_share_by_category(silver(spark, data_dir))


def category_segment_matrix(spark, data_dir):
    return seasonality.category_segment_matrix(silver(spark, data_dir))


def sales_rollup_category_segment(spark, data_dir):
    return seasonality.sales_rollup_category_segment(silver(spark, data_dir))


def revenue_pareto_categories(spark, data_dir):
    return seasonality.revenue_pareto_categories(silver(spark, data_dir))


# Statistics.

def category_price_stats(spark, data_dir):
    return statistics.category_price_stats(silver(spark, data_dir))


def marketing_correlation_by_category(spark, data_dir):
    return statistics.marketing_correlation_by_category(silver(spark, data_dir))


def discount_units_by_category(spark, data_dir):
    return statistics.discount_units_by_category(silver(spark, data_dir))


def numeric_correlation_matrix(spark, data_dir):
    return statistics.numeric_correlation_matrix(silver(spark, data_dir))


def units_regression(spark, data_dir):
    return statistics.units_regression(silver(spark, data_dir))


def approx_distinct_categories_by_segment(spark, data_dir):
    return statistics.approx_distinct_categories_by_segment(silver(spark, data_dir))


def approx_price_quantiles(spark, data_dir):
    return statistics.approx_price_quantiles(silver(spark, data_dir))


def approx_heavy_categories(spark, data_dir):
    return statistics.approx_heavy_categories(silver(spark, data_dir))


def price_sigma_clipping(spark, data_dir):
    return statistics.price_sigma_clipping(silver(spark, data_dir))


# Data quality over the raw rows.

def table_profile(spark, data_dir):
    return quality.table_profile(bronze(spark, data_dir))


def null_counts(spark, data_dir):
    return quality.null_counts(cleaning.drop_empty_rows(bronze(spark, data_dir)))


def range_violations(spark, data_dir):
    return quality.range_violations(cleaning.before_clamp(bronze(spark, data_dir)))


def cleaning_audit(spark, data_dir):
    return quality.cleaning_audit(bronze(spark, data_dir))


def preview_rows(spark, data_dir):
    return quality.preview_rows(silver(spark, data_dir))


def drop_duplicate_rows(spark, data_dir):
    return cleaning.drop_duplicate_rows(bronze(spark, data_dir))


def duplicate_groups(spark, data_dir):
    return quality.duplicate_groups(bronze(spark, data_dir))


def invalid_date_values(spark, data_dir):
    return quality.invalid_date_values(bronze(spark, data_dir))


def text_variant_groups(spark, data_dir):
    return quality.text_variant_groups(bronze(spark, data_dir))


def category_spelling_merges(spark, data_dir):
    return spellings.category_spelling_merges(silver(spark, data_dir))


def detail_extract(spark, data_dir):
    return _detail_extract(kpis.with_revenue(silver(spark, data_dir)))


# Drop-file health.

def null_counts_by_file(spark, data_dir):
    return quality.null_counts_by_file(lines(spark, data_dir))


def file_delivery_audit(spark, data_dir):
    return quality.file_delivery_audit(lines(spark, data_dir))


def redelivery_changes(spark, data_dir):
    """Writes the added and removed records themselves to their own folder."""
    landed = lines(spark, data_dir)
    path = f"{new_run_dir(spark, 'redeliveries')}/records"
    layers.write_layer(redeliveries.record_changes(landed), path)
    return redeliveries.redelivery_changes(landed, layers.read_layer(spark, path, "record changes"))


def revenue_restatements(spark, data_dir):
    return redeliveries.revenue_restatements(lines(spark, data_dir))


def quarantine_bad_lines(spark, data_dir):
    """Writes the quarantined lines to their own folder and the well-formed
    ones on towards Bronze, then returns the quarantined lines."""
    root = new_run_dir(spark, "quarantine")
    src = lines(spark, data_dir)
    bad_path, good_path = f"{root}/quarantine", f"{root}/accepted"
    src_ok = drops.well_formed_lines(src)
    drops_bad = drops.quarantine_lines(src)
    drops_bad.write.mode("overwrite").parquet(bad_path)
    drops.parse_records(src_ok).write.mode("overwrite").parquet(good_path)
    return spark.read.parquet(bad_path)


# Layer jobs.

def build_bronze(spark, data_dir):
    root = new_run_dir(spark, "bronze")
    return layers.build_bronze(spark, table_path(data_dir, LINES_TABLE), f"{root}/bronze").output


def build_silver(spark, data_dir):
    root = new_run_dir(spark, "silver")
    return layers.build_silver(spark, table_path(data_dir, BRONZE_TABLE), f"{root}/silver").output


def build_gold(spark, data_dir):
    root = new_run_dir(spark, "gold")
    paths = layers.LayerPaths(root)
    layers.build_silver(spark, table_path(data_dir, BRONZE_TABLE), paths.silver)
    return layers.build_gold(spark, paths.silver, paths.gold).output


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other source table."""
    return spark.read.parquet(table_path(data_dir, name))


def build_customer_gold(spark, data_dir):
    """Sales per customer as a table of the Gold layer."""
    read = lambda name: table(spark, data_dir, name)
    path = f"{new_run_dir(spark, 'customers')}/gold/customers"
    layers.write_layer(customers.customer_sales(read("orders"), read("customer"), read("nation"), read("region")), path)
    return layers.read_layer(spark, path, "Gold customers")


def _published(spark, data_dir, db=SQL_DATABASE):
    root = new_run_dir(spark, "catalog")
    paths = layers.LayerPaths(root)
    layers.build_silver(spark, table_path(data_dir, BRONZE_TABLE), paths.silver)
    layers.build_gold(spark, paths.silver, paths.gold)
    return layers.publish_catalog_tables(spark, paths.silver, paths.gold, paths.catalog, db)


def publish_catalog_tables(spark, data_dir):
    return _published(spark, data_dir).output


def list_tables(spark, data_dir):
    _published(spark, data_dir)
    return catalog.list_tables(spark, SQL_DATABASE)


def _publish_kpi(spark, data_dir, key, kpi):
    """Publish just the Gold table that a question reads."""
    catalog.publish_gold_tables(spark, {key: kpi(silver(spark, data_dir))}, new_run_dir(spark, "catalog"))


def top_categories_by_revenue(spark, data_dir):
    _publish_kpi(spark, data_dir, "category", kpis.sales_by_category)
    return questions.top_categories_by_revenue(spark)


def segments_by_discount(spark, data_dir):
    _publish_kpi(spark, data_dir, "segment", kpis.discount_by_segment)
    return questions.segments_by_discount(spark)


def best_selling_category(spark, data_dir):
    _publish_kpi(spark, data_dir, "top", kpis.top_categories_by_units)
    return questions.best_selling_category(spark)


def categories_by_price(spark, data_dir):
    _publish_kpi(spark, data_dir, "category", kpis.sales_by_category)
    return questions.categories_by_price(spark)


def units_by_discount(spark, data_dir):
    catalog.publish_silver_table(spark, silver(spark, data_dir), new_run_dir(spark, "catalog"))
    return questions.units_by_discount(spark)


def business_summary(spark, data_dir):
    catalog.publish_silver_table(spark, silver(spark, data_dir), new_run_dir(spark, "catalog"))
    return questions.business_summary(spark)


def monthly_seasonality(spark, data_dir):
    catalog.publish_silver_table(spark, silver(spark, data_dir), new_run_dir(spark, "catalog"))
    return questions.monthly_seasonality(spark)


def export_gold(spark, data_dir):
    root = new_run_dir(spark, "export")
    paths = layers.LayerPaths(root)
    layers.build_silver(spark, table_path(data_dir, BRONZE_TABLE), paths.silver)
    layers.build_gold(spark, paths.silver, paths.gold)
    return layers.export_gold(spark, paths.gold, table_path(data_dir, STORE_TABLE), paths.store).output


def run_all_layers(spark, data_dir):
    root = new_run_dir(spark, "layers")
    return layers.run_all_layers(
        spark, table_path(data_dir, LINES_TABLE), table_path(data_dir, STORE_TABLE), root
    ).output


# Document store.

def collection_counts(spark, data_dir):
    return documents.collection_counts(store(spark, data_dir))


def kpi_drift_vs_previous_export(spark, data_dir):
    """Each category's revenue now against the last exported figure."""
    previous = documents.collection_fields(
        store(spark, data_dir), GOLD_CATEGORY, {CATEGORY: T.StringType(), "Total_Ventas": T.DoubleType()}
    ).select(F.col(CATEGORY).alias("__pcat"), F.col("Total_Ventas").alias("previous_total"))
    current = kpis.sales_by_category(silver(spark, data_dir)).select(
        F.col(CATEGORY).alias("__ccat"), F.col("Total_Ventas").alias("current_total")
    )
    joined = previous.join(current, F.col("__pcat") == F.col("__ccat"), "full_outer")
    return joined.select(
        F.coalesce("__ccat", "__pcat").alias(CATEGORY),
        "previous_total",
        "current_total",
        (F.col("current_total") - F.col("previous_total")).alias("change"),
    )


# Streams over the landed drop-file lines.

def _deliveries(spark, data_dir, which):
    log = drop_stream.DeliveryLog(new_run_dir(spark, f"deliveries-{which}"), which)
    return drop_stream.run_deliveries(spark, data_dir.rstrip("/"), log, file_glob=f"{LINES_TABLE}.parquet")


def ingest_drops_stream(spark, data_dir):
    return drop_stream.bronze_records(spark, _deliveries(spark, data_dir, "first"))


def stream_daily_category_units(spark, data_dir):
    return drop_stream.daily_category_units(spark, _deliveries(spark, data_dir, "first"))


def stream_late_records(spark, data_dir):
    return drop_stream.late_records(spark, _deliveries(spark, data_dir, "first"))


def stream_arrival_windows(spark, data_dir):
    root = new_run_dir(spark, "arrivals")
    out = arrivals.run_arrival_windows(spark, data_dir.rstrip("/"), root, file_glob=f"{LINES_TABLE}.parquet")
    return arrivals.arrival_windows(spark, out)


def upsert_bronze_by_file(spark, data_dir):
    """The latest delivery of each file replaces its earlier ones."""
    return drop_stream.bronze_records(spark, _deliveries(spark, data_dir, "latest"))


# Models.

def units_forecast_monthly(spark, data_dir):
    return models.units_forecast_monthly(silver(spark, data_dir))


def transaction_clusters(spark, data_dir):
    return models.transaction_clusters(silver(spark, data_dir))


def high_volume_classifier(spark, data_dir):
    return models.high_volume_classifier(silver(spark, data_dir))


def predict_units_sold(spark, data_dir):
    """Stores the model and its test error beside the Silver rows that it learned from."""
    root = new_run_dir(spark, "units")
    rows = layers.build_silver(spark, table_path(data_dir, BRONZE_TABLE), f"{root}/silver").output
    scored, error = models.predict_units(rows, f"{root}/model")
    layers.write_layer(error, f"{root}/test_error")
    return scored


# Customers and products over orders.

def customer_cohort_retention(spark, data_dir):
    return customers.cohort_retention(table(spark, data_dir, "orders"))


def customer_rfm_scores(spark, data_dir):
    return customers.rfm_scores(table(spark, data_dir, "orders"))


def products_bought_together(spark, data_dir):
    return baskets.products_bought_together(table(spark, data_dir, "lineitem"), table(spark, data_dir, "part"))


def recommend_products(spark, data_dir):
    """Recommendations as a table of the Gold layer."""
    path = f"{new_run_dir(spark, 'recommendations')}/gold/recommendations"
    layers.write_layer(baskets.recommend_products(table(spark, data_dir, "orders"), table(spark, data_dir, "lineitem")), path)
    return layers.read_layer(spark, path, "Gold recommendations")


# Users over events.

def user_sessions(spark, data_dir):
    out = event_stream.run_events(spark, data_dir.rstrip("/"), new_run_dir(spark, "events"), file_glob="events.parquet")
    return event_stream.sessions(spark, out)


def purchase_last_touch(spark, data_dir):
    return events.purchase_last_touch(spark.read.schema(events.EVENT_COLUMNS).parquet(table_path(data_dir, "events")))
