"""The four marts: orders, RFM, customer segments and delivery analysis.

Lineage::

    stg_orders, stg_customers, payments, items -> mart_orders
    mart_orders -> mart_rfm -> mart_customer_segments
    mart_orders, stg_order_items, stg_sellers -> mart_delivery_analysis

All joins are left equality joins, so a null key matches nothing and an order is never lost.
None is forced to broadcast: customers, items and sellers grow with the orders. Adaptive
execution turns a join into a broadcast only after measuring the smaller side, and splits a
skewed key's partition (a seller with a tenth of all items, say) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.expressions import (
    add_days,
    calendar_days,
    delay_flag,
    segment_by_rules,
)
from tradewind.operators.joins import salted_left_join
from tradewind.operators.rollups import item_rollup, payment_rollup, payment_totals

MART_ORDERS_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_unique_id",
    "city",
    "state",
    "order_status",
    "ordered_at",
    "approved_at",
    "shipped_at",
    "delivered_at",
    "estimated_delivery_at",
    "total_payment",
    "payment_count",
    "payment_type",
    "item_count",
    "total_price",
    "total_freight",
    "is_delayed",
]

DELIVERED = "delivered"


def mart_orders(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    payments: DataFrame,
    items: DataFrame,
    distinct_sums: bool = True,
) -> DataFrame:
    """Every staged order of any status with its customer, payment and item rollups.

    ``payments`` and ``items`` may be raw or staged rows when ``distinct_sums`` is true (the
    warehouse semantics, where equal values count once). With ``distinct_sums=False`` the
    payment total adds every staged payment row; pass staged payments then. Without a match the
    rollup columns are null, counts included. ``is_delayed`` is never null.
    """
    pay = payment_rollup(payments) if distinct_sums else payment_totals(payments)
    customers = stg_customers.select("customer_id", "customer_unique_id", "city", "state")
    joined = (
        stg_orders.join(customers, "customer_id", "left")
        .join(pay, "order_id", "left")
        .join(item_rollup(items), "order_id", "left")
    )
    return joined.select(
        *[c for c in MART_ORDERS_COLUMNS if c != "is_delayed"],
        delay_flag("delivered_at", "estimated_delivery_at").alias("is_delayed"),
    )


def delivered_with_time(df: DataFrame) -> Column:
    """Orders whose status is exactly 'delivered' and that have a delivery time."""
    return (F.col("order_status") == F.lit(DELIVERED)) & F.col("delivered_at").isNotNull()


def rfm_anchor(orders: DataFrame) -> Column:
    """The RFM anchor time: latest delivered order time plus one day, as a scalar.

    ``orders`` is any frame with staged order columns. The value is the same over staged
    orders and over ``mart_orders`` (joins only repeat rows, which a maximum ignores), so
    passing the narrow orders frame keeps this subquery to one pruned, filtered scan.
    """
    latest = orders.where(delivered_with_time(orders)).agg(F.max("ordered_at").alias("latest"))
    return add_days(latest.scalar(), 1)


def anchor_table(orders: DataFrame) -> DataFrame:
    """``rfm_anchor`` as a one-row table with column ``anchor``."""
    return (
        orders.where(delivered_with_time(orders))
        .agg(F.max("ordered_at").alias("latest"))
        .select(add_days("latest", 1).alias("anchor"))
    )


def mart_rfm(mart: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Recency, frequency and monetary value per person over delivered orders.

    recency counts calendar midnights from the person's latest order to the anchor; frequency
    counts kept rows (join repeats included); monetary sums their payment totals. Persons
    with a null id form one group. ``anchor`` defaults to the one computed from ``mart``.
    """
    if anchor is None:
        anchor = rfm_anchor(mart)
    kept = mart.where(delivered_with_time(mart))
    per_person = kept.groupBy("customer_unique_id").agg(
        F.max("ordered_at").alias("last_order"),
        F.count("order_id").alias("frequency"),
        F.sum("total_payment").alias("monetary"),
    )
    return per_person.select(
        "customer_unique_id",
        calendar_days("last_order", anchor).alias("recency"),
        "frequency",
        F.col("monetary").cast("decimal(38,2)").alias("monetary"),
    )


def mart_customer_segments(
    rfm: DataFrame,
    vip_min: float = 500,
    active_days: int = 180,
    at_risk_days: int = 365,
) -> DataFrame:
    """Each RFM person with the first matching rule-based segment."""
    return rfm.withColumn(
        "segment",
        segment_by_rules("recency", "monetary", vip_min, active_days, at_risk_days),
    )


def mart_delivery_analysis(
    mart: DataFrame,
    stg_order_items: DataFrame,
    stg_sellers: DataFrame,
    seller_salt_buckets: int = 1,
) -> DataFrame:
    """Delivered orders with both delivery and estimate times, one row per item row.

    Items are joined without de-duplication, so two items from one seller give two identical
    rows; reports collapse them before counting. ``seller_id`` and ``seller_state`` come from
    the seller side, so they are null for an unknown seller or an order without items.
    Day counts are calendar-date differences; ``is_delayed`` compares times, so a delivery at
    15:00 on the estimate's day is delayed with ``delay_days`` 0. ``seller_salt_buckets`` > 1
    spreads each seller's items over that many tasks in the seller join (for a seller with a
    large share of the items when adaptive skew splitting is not enough).
    """
    orders = mart.where(
        delivered_with_time(mart) & F.col("estimated_delivery_at").isNotNull()
    ).select(
        "order_id",
        "customer_unique_id",
        F.col("state").alias("customer_state"),
        "ordered_at",
        "shipped_at",
        "delivered_at",
        "estimated_delivery_at",
        "is_delayed",
    )
    items = stg_order_items.select("order_id", F.col("seller_id").alias("item_seller_id"))
    sellers = stg_sellers.select(
        F.col("seller_id").alias("seller_key"),
        F.col("state").alias("seller_state"),
    )
    joined = salted_left_join(
        orders.join(items, "order_id", "left"),
        sellers,
        "item_seller_id",
        "seller_key",
        seller_salt_buckets,
        spread_by=["order_id"],
    )
    return joined.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        F.col("seller_key").alias("seller_id"),
        "seller_state",
        "ordered_at",
        "shipped_at",
        "delivered_at",
        "estimated_delivery_at",
        "is_delayed",
        calendar_days("ordered_at", "delivered_at").alias("actual_delivery_days"),
        calendar_days("ordered_at", "estimated_delivery_at").alias("estimated_delivery_days"),
        calendar_days("estimated_delivery_at", "delivered_at").alias("delay_days"),
    )
