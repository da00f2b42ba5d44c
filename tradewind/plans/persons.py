"""How persons behave over time: repeat purchases per cohort and moves between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.plans.marts import delivered_with_time


def cohort_retention(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Persons of each first-purchase month who bought again, per number of months since.

    Only delivered orders with both times count. Orders are reduced to one row per person and month
    first, so even a person with very many orders has few rows.
    """
    months = (
        stg_orders.where(delivered_with_time(stg_orders) & F.col("ordered_at").isNotNull())
        .join(stg_customers.where("customer_unique_id is not null"), "customer_id")
        .select("customer_unique_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    )
    counts = months.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("persons"))
    # Everyone in a cohort bought in its first month, so that month has the greatest count.
    whole = F.max("persons").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_persons", whole).withColumn("share", F.col("persons") / F.col("cohort_persons"))


def orders_before(raw_orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The raw orders without those bought or delivered at or after ``cutoff``."""
    before = lambda column: F.col(column).isNull() | (F.col(column) < F.lit(cutoff).cast("timestamp_ntz"))
    return raw_orders.where(before("order_purchase_timestamp") & before("order_delivered_customer_date"))


def segment_transition(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Persons per pair of segments in two snapshots; ``from_segment`` is null for new persons."""
    before = earlier.select("customer_unique_id", F.col("segment").alias("from_segment"))
    after = later.where("customer_unique_id is not null").select("customer_unique_id", F.col("segment").alias("to_segment"))
    moves = after.join(before, "customer_unique_id", "left").groupBy("from_segment", "to_segment")
    return moves.agg(F.count(F.lit(1)).alias("persons"))
