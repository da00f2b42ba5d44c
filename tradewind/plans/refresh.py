"""The daily refresh: load landing files, stage, check quality, build marts, write all tables.

Every step replaces its tables (``mode("overwrite")``), so a run that stops part way and is
started again ends with the same tables as one clean run. Each step reads the tables the step
before wrote, not their lazy plans: the order mart is computed once and read by the three marts
built on it, and a lost executor costs a re-read of written files rather than a recomputation
from the landing files.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import quality
from tradewind.operators.staging import STAGING_MODELS, stage_models
from tradewind.plans import marts
from tradewind.sources.jdbc import jdbc_overwrite
from tradewind.sources.landing import load_raw_tables
from tradewind.sources.schemas import RAW_SCHEMAS

# The staging models that the marts are built from.
MART_SOURCES = ("stg_orders", "stg_customers", "stg_order_payments", "stg_order_items", "stg_sellers")
MART_NAMES = ("mart_orders", "mart_rfm", "mart_customer_segments", "mart_delivery_analysis")


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``folder`` and return a reader of the written rows."""
    path = _path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _count_rows(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(name_column), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(_path(folder, name)) for name in names}


def stage_all_models(
    spark: SparkSession, raw_dir: str, staging_dir: str, names: Iterable[str] = STAGING_MODELS
) -> DataFrame:
    """Write the staging models (all eight, or those named); one row per model with its rows."""
    models = stage_models(lambda table: spark.read.parquet(_path(raw_dir, table)), names)
    written = {name: write_table(df, staging_dir, name) for name, df in models.items()}
    return _count_rows(written, "model")


def build_marts(spark: SparkSession, staging_dir: str, marts_dir: str) -> DataFrame:
    """Write the four marts from the staging tables; one row per mart with its rows."""
    stg = read_tables(spark, staging_dir, MART_SOURCES)
    orders = write_table(
        marts.mart_orders(
            stg["stg_orders"],
            stg["stg_customers"],
            stg["stg_order_payments"],
            stg["stg_order_items"],
        ),
        marts_dir,
        "mart_orders",
    )
    rfm = write_table(marts.mart_rfm(orders), marts_dir, "mart_rfm")
    segments = write_table(marts.mart_customer_segments(rfm), marts_dir, "mart_customer_segments")
    delivery = write_table(
        marts.mart_delivery_analysis(orders, stg["stg_order_items"], stg["stg_sellers"]),
        marts_dir,
        "mart_delivery_analysis",
    )
    return _count_rows(
        {
            "mart_orders": orders,
            "mart_rfm": rfm,
            "mart_customer_segments": segments,
            "mart_delivery_analysis": delivery,
        },
        "model",
    )


def write_quality_report(spark: SparkSession, staging_dir: str, out_dir: str) -> DataFrame:
    """Run the ten checks on the staging tables and write the report; failures are reported."""
    stg = read_tables(spark, staging_dir, STAGING_MODELS)
    return write_table(quality.quality_report(stg), out_dir, "quality_report")


def daily_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    files: dict[str, str] | None = None,
    publish_jdbc: dict[str, str] | None = None,
    single_line_tables: frozenset[str] = frozenset(),
) -> DataFrame:
    """Run load, staging, quality checks and marts; one row per table written with its rows.

    Tables go to ``raw``, ``staging``, ``quality`` and ``marts`` folders under
    ``warehouse_dir``. With ``publish_jdbc`` the four marts and the quality report are also
    replaced in that database, for dashboards that read them there. Landing files of
    ``single_line_tables`` (no line breaks in their text) are read without a search for the records' starts.
    """
    base = warehouse_dir.rstrip("/")
    raw_dir, staging_dir = f"{base}/raw", f"{base}/staging"
    quality_dir, marts_dir = f"{base}/quality", f"{base}/marts"
    # Each step writes its tables before returning; the returned counts are not needed here.
    load_raw_tables(spark, landing_dir, raw_dir, files, single_line_tables=single_line_tables)
    stage_all_models(spark, raw_dir, staging_dir)
    write_quality_report(spark, staging_dir, quality_dir)
    build_marts(spark, staging_dir, marts_dir)
    if publish_jdbc is not None:
        published = {
            **read_tables(spark, marts_dir, MART_NAMES),
            "quality_report": spark.read.parquet(_path(quality_dir, "quality_report")),
        }
        for name, df in published.items():
            jdbc_overwrite(df, name, publish_jdbc)
    written = {
        **read_tables(spark, raw_dir, RAW_SCHEMAS),
        **read_tables(spark, staging_dir, STAGING_MODELS),
        "quality_report": spark.read.parquet(_path(quality_dir, "quality_report")),
        **read_tables(spark, marts_dir, MART_NAMES),
    }
    return _count_rows(written, "table_name")
