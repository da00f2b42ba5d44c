"""Named jobs: each reads the raw tables of one folder and returns a result DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``, where ``tables_dir``
holds one ``<raw table>.parquet`` per raw table. Most jobs compose the library's operators into
one lazy plan over the raw tables, and the caller decides when to run it. Jobs that publish
tables, run streams, fit clusters or read the persons in several passes write their tables (to
the session's shared checkpoint folder) before returning a reader of the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import profiling, quality, rollups, staging
from tradewind.plans import (
    baskets,
    clustering,
    exploration,
    lateness,
    marts,
    nearest,
    persons,
    refresh,
    reports,
    routes,
    volume,
    workload,
)
from tradewind.session import new_work_dir
from tradewind.sources.tables import RawTables, materialize, read_table, write_parquet, write_shared
from tradewind.streaming import alerts, ingest


def raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


# --- staging models ---------------------------------------------------------------------


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders: distinct raw order rows under the model's column names."""
    return staging.stg_orders(raw_tables(spark, tables_dir).orders)


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers: distinct raw customer rows; zip prefixes stay text."""
    return staging.stg_customers(raw_tables(spark, tables_dir).customers)


def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order items: distinct raw item rows."""
    return staging.stg_order_items(raw_tables(spark, tables_dir).order_items)


def stg_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payments: distinct raw payment rows."""
    return staging.stg_order_payments(raw_tables(spark, tables_dir).order_payments)


def stg_order_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged reviews: valid scores as int, dates parsed, distinct rows."""
    return staging.stg_order_reviews(raw_tables(spark, tables_dir).order_reviews)


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged products: distinct raw product rows under the model's column names."""
    return staging.stg_products(raw_tables(spark, tables_dir).products)


def stg_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sellers: distinct raw seller rows under the model's column names."""
    return staging.stg_sellers(raw_tables(spark, tables_dir).sellers)


def stg_category_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged category names with their English names, distinct rows."""
    return staging.stg_category_translation(raw_tables(spark, tables_dir).category_translation)


def staged_models(
    spark: SparkSession, tables_dir: str, names: Iterable[str] = staging.STAGING_MODELS
) -> dict[str, DataFrame]:
    return staging.stage_models(raw_tables(spark, tables_dir).table, names)


# --- rollups and marts ------------------------------------------------------------------


def payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: distinct payment sum, distinct sequence count, greatest payment type."""
    # Distinct aggregates ignore repeated rows, so the raw rows give the staged result.
    return rollups.payment_rollup(raw_tables(spark, tables_dir).order_payments)


def item_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: distinct item count and distinct price and freight sums."""
    return rollups.item_rollup(raw_tables(spark, tables_dir).order_items)


def _mart_orders(raw: RawTables, distinct_sums: bool = True) -> DataFrame:
    payments = raw.order_payments if distinct_sums else staging.stg_order_payments(raw.order_payments)
    return marts.mart_orders(
        staging.stg_orders(raw.orders),
        staging.stg_customers(raw.customers),
        payments,
        raw.order_items,
        distinct_sums=distinct_sums,
    )


def _anchor(raw: RawTables):
    return marts.rfm_anchor(staging.rename_orders(raw.orders))


def _mart_rfm(raw: RawTables, distinct_sums: bool = True) -> DataFrame:
    return marts.mart_rfm(_mart_orders(raw, distinct_sums), anchor=_anchor(raw))


def _segments(raw: RawTables) -> DataFrame:
    return marts.mart_customer_segments(_mart_rfm(raw))


def _delivery(raw: RawTables) -> DataFrame:
    return marts.mart_delivery_analysis(
        _mart_orders(raw),
        staging.stg_order_items(raw.order_items),
        staging.stg_sellers(raw.sellers),
    )


def mart_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged order with its customer, payment and item rollups and delay flag."""
    return _mart_orders(raw_tables(spark, tables_dir))


def rfm_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RFM anchor: latest delivered order time plus one day, as one row."""
    return marts.anchor_table(staging.rename_orders(raw_tables(spark, tables_dir).orders))


def mart_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse RFM per person over delivered orders (calendar-day recency, distinct sums)."""
    return _mart_rfm(raw_tables(spark, tables_dir))


def mart_rfm_true_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse RFM with every staged payment row counted in monetary."""
    return _mart_rfm(raw_tables(spark, tables_dir), distinct_sums=False)


def mart_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM persons with their rule-based segment."""
    return _segments(raw_tables(spark, tables_dir))


def mart_delivery_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders with both times, one row per item, with seller state and day counts."""
    return _delivery(raw_tables(spark, tables_dir))


# --- reports ----------------------------------------------------------------------------


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean monetary value per rule-based segment."""
    return reports.segment_summary(_segments(raw_tables(spark, tables_dir)))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of payment rows per payment type."""
    return reports.payment_mix(raw_tables(spark, tables_dir).order_payments)


def delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and delayed orders and delay rate per customer state, ranked."""
    return reports.delay_by_state(_delivery(raw_tables(spark, tables_dir)))


def delay_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and delayed orders and delay rate per seller."""
    return reports.delay_by_seller(_delivery(raw_tables(spark, tables_dir)))


def delivery_time_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders, delayed orders and share per number of days to delivery."""
    return reports.delivery_time_distribution(_delivery(raw_tables(spark, tables_dir)))


def delivery_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments, mean delivery days and delay rate per seller and customer state."""
    return reports.delivery_routes(_delivery(raw_tables(spark, tables_dir)))


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, orders, revenue and freight per product category."""
    raw = raw_tables(spark, tables_dir)
    return reports.category_sales(
        staging.stg_order_items(raw.order_items),
        staging.stg_products(raw.products),
        staging.stg_category_translation(raw.category_translation),
    )


def review_score_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, mean score and low-score share for delayed versus on-time orders."""
    raw = raw_tables(spark, tables_dir)
    return reports.review_score_by_delay(
        staging.stg_order_reviews(raw.order_reviews), _mart_orders(raw)
    )


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: items, orders, revenue, delivered and delayed orders, mean review score."""
    raw = raw_tables(spark, tables_dir)
    return reports.seller_scorecard(
        staging.stg_order_items(raw.order_items),
        _mart_orders(raw),
        staging.stg_order_reviews(raw.order_reviews),
    )


def seller_shipping_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: items handed to the carrier, late hand-overs, late share and hours late."""
    raw = raw_tables(spark, tables_dir)
    return reports.seller_shipping_sla(
        staging.stg_order_items(raw.order_items), staging.stg_orders(raw.orders)
    )


def fulfilment_stage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours from purchase to approval, to carrier and to delivery, per purchase month."""
    return reports.fulfilment_stage_hours(staging.stg_orders(raw_tables(spark, tables_dir).orders))


def monthly_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, deliveries, delays and payments per purchase month."""
    return reports.monthly_order_summary(_mart_orders(raw_tables(spark, tables_dir)))


def customer_state_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, delivered orders, revenue and distinct persons per customer state."""
    return reports.customer_state_revenue(_mart_orders(raw_tables(spark, tables_dir)))


def payment_item_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight."""
    raw = raw_tables(spark, tables_dir)
    return reports.payment_item_reconciliation(
        staging.stg_order_payments(raw.order_payments),
        staging.stg_order_items(raw.order_items),
    )


def distinct_sum_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payment or price total changes under distinct sums."""
    raw = raw_tables(spark, tables_dir)
    return reports.distinct_sum_loss(
        staging.stg_order_payments(raw.order_payments),
        staging.stg_order_items(raw.order_items),
    )


def installments_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count, installments and values per payment type."""
    raw = raw_tables(spark, tables_dir)
    return reports.installments_by_payment_type(staging.stg_order_payments(raw.order_payments))


def top_sellers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sellers with the highest item revenue, ties at the cut kept."""
    raw = raw_tables(spark, tables_dir)
    return reports.top_sellers_by_revenue(staging.stg_order_items(raw.order_items))


def product_dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, mean weight, volume and photo count per category."""
    raw = raw_tables(spark, tables_dir)
    return reports.product_dimension_profile(staging.stg_products(raw.products))


def geolocation_zip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct geolocation points, mean coordinates and states per zip prefix."""
    return reports.geolocation_zip_summary(raw_tables(spark, tables_dir).geolocation)


def seller_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged seller with the mean coordinates of its zip prefix."""
    raw = raw_tables(spark, tables_dir)
    return reports.seller_locations(
        staging.stg_sellers(raw.sellers), reports.geolocation_zip_summary(raw.geolocation)
    )


def review_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, answered reviews and mean answer hours per score."""
    raw = raw_tables(spark, tables_dir)
    return reports.review_response_time(staging.stg_order_reviews(raw.order_reviews))


def delivery_day_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and elapsed days to delivery for each delivered staged order."""
    return reports.delivery_day_measures(staging.stg_orders(raw_tables(spark, tables_dir).orders))


def order_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest purchase time over all raw orders."""
    return reports.order_time_range(raw_tables(spark, tables_dir).orders)


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order statuses with their row counts."""
    return reports.order_status_counts(raw_tables(spark, tables_dir).orders)


# --- quality and profiles ---------------------------------------------------------------


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten checks, written as a table under the shared work folder and read back."""
    names = quality.checked_models(quality.NOT_NULL_CHECKS + quality.UNIQUE_CHECKS)
    report = quality.quality_report(staged_models(spark, tables_dir, names))
    return write_parquet(report, new_work_dir(spark, "quality_report"))


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows failing a not-null check, written as a quarantine table and read back."""
    names = quality.checked_models(quality.NOT_NULL_CHECKS)
    rows = quality.null_key_rows(staged_models(spark, tables_dir, names))
    return write_parquet(rows, new_work_dir(spark, "null_key_rows"))


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link between staging models, the rows whose key has no partner."""
    return quality.unmatched_keys(staged_models(spark, tables_dir))


def review_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share, length and scores of review comments per product category."""
    stg = staged_models(spark, tables_dir, ["stg_order_reviews", "stg_order_items", "stg_products"])
    return reports.review_text_quality(*stg.values())


def conflicting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one staged row, for the uniqueness checks."""
    return quality.conflicting_keys(staged_models(spark, tables_dir, quality.checked_models(quality.UNIQUE_CHECKS)))


def rejected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews with an invalid score, written as a quarantine table and read back."""
    rows = staging.rejected_reviews(raw_tables(spark, tables_dir).order_reviews)
    return write_parquet(rows, new_work_dir(spark, "rejected_reviews"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the nine raw tables and the eight staging models."""
    raw = raw_tables(spark, tables_dir).all()
    return profiling.row_counts({**raw, **staging.stage_models(raw.get)})


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and null count of every raw column."""
    return profiling.column_profile(raw_tables(spark, tables_dir).all())


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, distinct and repeated row counts per raw table."""
    return profiling.duplicate_raw_rows(raw_tables(spark, tables_dir).all())


# --- exploratory RFM and clusters -------------------------------------------------------


def _rfm_exploratory(raw: RawTables) -> DataFrame:
    return exploration.rfm_exploratory(raw.orders, raw.customers, raw.order_payments)


def rfm_exploratory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory RFM per person from raw rows: paid delivered orders, elapsed days."""
    return _rfm_exploratory(raw_tables(spark, tables_dir))


def _rfm_written(raw: RawTables) -> DataFrame:
    # The statistics below read the persons in several passes; write them once.
    return write_shared(_rfm_exploratory(raw), "rfm-exploratory")


def rfm_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the exploratory RFM measures."""
    return exploration.rfm_describe(_rfm_written(raw_tables(spark, tables_dir)))


def rfm_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histograms of exploratory recency, frequency and monetary."""
    return exploration.rfm_histogram(_rfm_written(raw_tables(spark, tables_dir)))


def rfm_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the exploratory RFM measures."""
    return exploration.rfm_quantiles_approx(_rfm_exploratory(raw_tables(spark, tables_dir)))


def rfm_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of exploratory recency and monetary per person."""
    return exploration.rfm_standardize(_rfm_written(raw_tables(spark, tables_dir)))


def one_time_buyer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons, one-time buyers and their share in the exploratory RFM."""
    return exploration.one_time_buyer_share(_rfm_exploratory(raw_tables(spark, tables_dir)))


def segment_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment, recency and monetary per person, for a scatter chart."""
    return exploration.segment_scatter(_segments(raw_tables(spark, tables_dir)))


def distinct_persons_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct persons per customer state."""
    customers = staging.stg_customers(raw_tables(spark, tables_dir).customers)
    return reports.distinct_persons_approx(customers)


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best K-Means cost for k from 2 to 10 on standardized recency and monetary."""
    rfm = _rfm_written(raw_tables(spark, tables_dir))
    return clustering.kmeans_elbow(exploration.rfm_standardize(rfm))


def _clusters(raw: RawTables) -> DataFrame:
    return clustering.customer_clusters(_rfm_exploratory(raw))


def customer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons in four K-Means clusters, each named as a segment."""
    return _clusters(raw_tables(spark, tables_dir))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recency, frequency, monetary and persons per cluster, to one decimal."""
    return clustering.cluster_summary(_clusters(raw_tables(spark, tables_dir)))


def clusters_vs_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per pair of rule-based and clustered segment."""
    raw = raw_tables(spark, tables_dir)
    return clustering.clusters_vs_rules(_segments(raw), _clusters(raw))


# --- persons over time ------------------------------------------------------------------


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons who buy again, per month of their first purchase and months since."""
    raw = raw_tables(spark, tables_dir)
    return persons.cohort_retention(staging.stg_orders(raw.orders), staging.stg_customers(raw.customers))


def segment_transition(
    spark: SparkSession,
    tables_dir: str,
    earlier: dt.datetime = dt.datetime(2018, 8, 1),
    later: dt.datetime = dt.datetime(2018, 8, 2),
) -> DataFrame:
    """Persons who moved between segments from one refresh to a later one, by what was known then."""
    raw = raw_tables(spark, tables_dir)
    snapshot = lambda cutoff: _segments(raw.with_table("raw_orders", persons.orders_before(raw.orders, cutoff)))
    return persons.segment_transition(snapshot(earlier), snapshot(later))


# --- deliveries -------------------------------------------------------------------------


def late_delivery_risk(spark: SparkSession, tables_dir: str, split: dt.datetime = dt.datetime(2018, 6, 1)) -> DataFrame:
    """Probability that an order bought at or after ``split`` arrives late, learnt from earlier ones."""
    models = ("stg_orders", "stg_customers", "stg_order_items", "stg_products", "stg_sellers")
    facts = lateness.purchase_facts(*staged_models(spark, tables_dir, models).values())
    return lateness.late_delivery_risk(facts, split)


def seller_state_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between seller and customer for every delivered item; places come from both geolocation tables."""
    models = ("stg_orders", "stg_customers", "stg_order_items", "stg_sellers")
    places = raw_tables(spark, tables_dir).geolocation, read_table(spark, tables_dir, "geolocation_extra")
    return routes.seller_state_distance(*staged_models(spark, tables_dir, models).values(), routes.zip_centroids(*places))


def seller_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most orders each seller had waiting for hand-over at once, and when."""
    raw = raw_tables(spark, tables_dir)
    # Repeated rows change neither an order's times nor its sellers.
    return workload.seller_open_orders(staging.rename_orders(raw.orders), raw.order_items)


def delivery_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders still undelivered n days after purchase, per customer state."""
    raw = raw_tables(spark, tables_dir)
    return workload.delivery_survival(staging.rename_orders(raw.orders), staging.stg_customers(raw.customers))


def nearest_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest sellers of every customer zip prefix; places come from both geolocation tables."""
    raw = raw_tables(spark, tables_dir)
    centroids = routes.zip_centroids(raw.geolocation, read_table(spark, tables_dir, "geolocation_extra"))
    # Only keys and zip codes count, each once, so repeated rows need no removal first.
    customers = staging.project_rename(raw.customers, staging.CUSTOMERS_COLUMNS)
    sellers = staging.project_rename(raw.sellers, staging.SELLERS_COLUMNS)
    return nearest.nearest_sellers(customers, sellers, centroids)


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of product categories that the same persons buy, and how much more often than by chance."""
    models = ("stg_orders", "stg_customers", "stg_order_items", "stg_products")
    return baskets.categories_bought_together(baskets.person_categories(*staged_models(spark, tables_dir, models).values()))


def order_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the daily number of orders from a customer state moves to a new lasting level."""
    raw = raw_tables(spark, tables_dir)
    # Orders are counted once a day and state, so repeated rows need no removal first.
    orders, customers = staging.rename_orders(raw.orders), staging.project_rename(raw.customers, staging.CUSTOMERS_COLUMNS)
    return volume.order_volume_shifts(volume.daily_orders(orders, customers))


# --- table writes -----------------------------------------------------------------------


def stage_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the eight staging models to a fresh folder; rows written per model."""
    return refresh.stage_all_models(spark, tables_dir, new_work_dir(spark, "staging"))


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the raw tables, then write the four marts from them; rows written per mart."""
    staging_dir = new_work_dir(spark, "staging")
    refresh.stage_all_models(spark, tables_dir, staging_dir, refresh.MART_SOURCES)
    return refresh.build_marts(spark, staging_dir, new_work_dir(spark, "marts"))


def materialize_table(
    spark: SparkSession, tables_dir: str, name: str = "published_mart_orders", kind: str = "table"
) -> DataFrame:
    """Publish the order mart under ``name`` twice and read it back by name."""
    mart = _mart_orders(raw_tables(spark, tables_dir))
    path = new_work_dir(spark, name) if kind == "table" else None
    materialize(mart, name, kind, path=path)
    return materialize(mart, name, kind, path=path)


# --- streams ----------------------------------------------------------------------------


def _stream_source(spark: SparkSession, tables_dir: str, table: str) -> str:
    # A stream would read a missing column as nulls; opening the table checks its stored schema.
    raw_tables(spark, tables_dir).table(table)
    # A glob matching the table's file(s): the file source streams a folder or a glob.
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def _read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def streaming_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw orders into a staged orders table and return the table."""
    work = new_work_dir(spark, "streaming_order_ingest")
    ingest.start_order_ingest(
        spark, _stream_source(spark, tables_dir, "raw_orders"), f"{work}/table", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/table")


def streaming_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw payments into running per-type totals and return the final totals."""
    work = new_work_dir(spark, "streaming_payment_totals")
    ingest.start_payment_totals(
        spark, _stream_source(spark, tables_dir, "raw_order_payments"), f"{work}/result", f"{work}/checkpoint"
    )
    return _read_result(
        spark, f"{work}/result", "payment_type string, payments bigint, total_value decimal(28,2)"
    )


def streaming_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw orders into running per-state delivery counts and return the final counts."""
    work = new_work_dir(spark, "streaming_delay_by_state")
    customers = staging.stg_customers(raw_tables(spark, tables_dir).customers)
    ingest.start_delay_by_state(
        spark,
        _stream_source(spark, tables_dir, "raw_orders"),
        customers,
        f"{work}/result",
        f"{work}/checkpoint",
    )
    return _read_result(
        spark,
        f"{work}/result",
        "customer_state string, orders bigint, delayed_orders bigint, delay_rate double",
    )


def overdue_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw orders into a table of alerts on overdue orders and return those that stand."""
    work = new_work_dir(spark, "overdue_order_alerts")
    alerts.start_overdue_alerts(spark, _stream_source(spark, tables_dir, "raw_orders"), f"{work}/alerts", f"{work}/checkpoint")
    return alerts.standing_alerts(_read_result(spark, f"{work}/alerts", alerts.CHANGE))
