"""Reported analyses over the marts and staging models.

Counting rules that repeat across reports: the delivery mart has one row per item, so every
per-order figure first collapses to one row per order (or order and seller) by a grouped
aggregate, then counts. Two-level aggregation of this kind uses partial aggregation on the map
side at both levels, so a hot state or seller never lands whole in one task; this is also
cheaper than several ``count_distinct`` aggregates, which Spark evaluates by expanding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.expressions import calendar_days, elapsed_days, hours_between
from tradewind.operators.rollups import decimal_mean
from tradewind.plans.marts import DELIVERED, delivered_with_time


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and mean monetary value per rule-based segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        decimal_mean("monetary").alias("mean_monetary"),
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Share of payment rows per payment type (rows with a type; repeats counted)."""
    typed = payments.where(F.col("payment_type").isNotNull())
    total = F.sum("payments").over(Window.partitionBy())
    return (
        typed.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("payments"))
        .select("payment_type", "payments", (F.col("payments") / total).alias("share"))
    )


def _per_order_delay(delivery: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, order_id) with whether any of its rows is delayed."""
    return delivery.groupBy(*keys, "order_id").agg(F.max("is_delayed").alias("any_delayed"))


def _order_counts(per_order: DataFrame, keys: list[str]) -> DataFrame:
    return per_order.groupBy(*keys).agg(
        F.count("order_id").alias("orders"),
        F.count(F.when(F.col("any_delayed"), F.col("order_id"))).alias("delayed_orders"),
    )


def rank_descending(df: DataFrame, column: str, rank_name: str = "rank") -> DataFrame:
    """Add ``rank_name`` = 1 + the number of rows with a larger ``column`` (ties share a rank).

    The ranking window runs over the distinct values of ``column`` with their row counts, not
    over the rows: for counts that sum to N there are at most about sqrt(2N) distinct values,
    so no single task ever holds the rows themselves.
    """
    levels = df.groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    higher = Window.orderBy(F.col(column).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        column,
        (F.coalesce(F.sum("__rows").over(higher), F.lit(0)) + 1).cast("int").alias(rank_name),
    )
    return df.join(ranks, column, "left")


def delay_by_state(delivery: DataFrame) -> DataFrame:
    """Delivered and delayed orders and delay rate per customer state, ranked by delays.

    ``rank`` is 1 plus the number of states with more delayed orders.
    """
    counts = _order_counts(_per_order_delay(delivery, ["customer_state"]), ["customer_state"])
    return rank_descending(counts, "delayed_orders").select(
        "customer_state",
        "orders",
        "delayed_orders",
        F.try_divide(F.col("delayed_orders"), F.col("orders")).alias("delay_rate"),
        "rank",
    )


def delay_by_seller(delivery: DataFrame) -> DataFrame:
    """Delivered and delayed orders per seller; an order with two sellers counts for each."""
    counts = _order_counts(_per_order_delay(delivery, ["seller_id"]), ["seller_id"])
    return counts.select(
        "seller_id",
        "orders",
        "delayed_orders",
        F.try_divide(F.col("delayed_orders"), F.col("orders")).alias("delay_rate"),
    )


def delivery_routes(delivery: DataFrame) -> DataFrame:
    """Shipments, mean delivery days and delay rate per (seller state, customer state)."""
    shipments = delivery.select(
        "order_id", "seller_state", "customer_state", "actual_delivery_days", "is_delayed"
    ).distinct()
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("actual_delivery_days").alias("mean_delivery_days"),
        F.avg(F.col("is_delayed").cast("double")).alias("delay_rate"),
    )


def category_sales(
    stg_order_items: DataFrame,
    stg_products: DataFrame,
    stg_category_translation: DataFrame,
) -> DataFrame:
    """Items, orders, revenue and freight per product category and its English name."""
    products = stg_products.select(
        F.col("product_id").alias("p_product_id"), "category_name"
    )
    names = stg_category_translation.select(
        F.col("product_category_name").alias("t_category_name"),
        F.col("category_name_english").alias("category_english"),
    )
    joined = stg_order_items.join(
        products, F.col("product_id") == F.col("p_product_id"), "left"
    ).join(names, F.col("category_name") == F.col("t_category_name"), "left")
    return joined.groupBy("category_name", "category_english").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def review_score_by_delay(stg_order_reviews: DataFrame, mart: DataFrame) -> DataFrame:
    """Review count, mean score and share of 1-2 scores for delayed versus on-time orders."""
    delivered = mart.where(delivered_with_time(mart)).select("order_id", "is_delayed")
    joined = stg_order_reviews.select("order_id", "review_score").join(delivered, "order_id")
    return joined.groupBy("is_delayed").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


def seller_scorecard(
    stg_order_items: DataFrame,
    mart: DataFrame,
    stg_order_reviews: DataFrame,
) -> DataFrame:
    """Per seller: items, orders, revenue, delivered and delayed orders, mean review score.

    Items are reduced to one row per seller and order, order flags and reviews to one per order, before
    they are joined, so no seller's rows are ever gathered in one place and items are read once. Items
    without an order id count as items only.
    """
    seller_orders = (
        stg_order_items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("order_items"), F.sum("price").alias("order_revenue"))
    )
    flags = mart.groupBy("order_id").agg(
        F.max(delivered_with_time(mart)).alias("delivered"),
        F.max("is_delayed").alias("delayed"),
    )
    reviews = stg_order_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_count"),
    )
    return (
        seller_orders.join(flags, "order_id", "left")
        .join(reviews, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("order_items").alias("items"),
            F.count("order_id").alias("orders"),
            F.sum("order_revenue").cast("decimal(28,2)").alias("revenue"),
            F.count_if("delivered").alias("delivered_orders"),
            F.count_if("delayed").alias("delayed_orders"),
            F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_count")).alias("mean_review_score"),
        )
    )


def review_text_quality(
    stg_order_reviews: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """Per product category: reviews, those with a comment, the comments' mean length, mean score.

    A review counts once in each category of its order's items, and in the null category if it has
    none. A comment of white space only, no-break spaces included, is no comment.
    """
    categories = (
        stg_order_items.select("order_id", "product_id")
        .join(stg_products.select("product_id", "category_name"), "product_id", "left")
        .select("order_id", "category_name")
        .distinct()
    )
    has_comment = F.col("comment_message").rlike(r"\P{IsWhite_Space}")
    return (
        stg_order_reviews.join(categories, "order_id", "left")
        .groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(has_comment).alias("commented"),
            (F.count_if(has_comment) / F.count(F.lit(1))).alias("comment_share"),
            F.avg(F.when(has_comment, F.length("comment_message"))).alias("mean_comment_length"),
            F.avg("review_score").alias("mean_score"),
        )
    )


def monthly_order_summary(mart: DataFrame) -> DataFrame:
    """Orders, deliveries, delays and payments per purchase month (its first day)."""
    return (
        mart.withColumn("month", F.trunc(F.to_date("ordered_at"), "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_status") == F.lit(DELIVERED)).alias("delivered"),
            F.count_if(F.col("is_delayed")).alias("delayed"),
            F.sum("total_payment").cast("decimal(38,2)").alias("payments"),
        )
    )


def payment_item_reconciliation(
    stg_order_payments: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Orders present in both tables whose payments differ from item prices plus freight."""
    zero = F.lit(0).cast("decimal(18,2)")
    paid = (
        stg_order_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("payment_value"), zero).alias("paid"))
    )
    billed = (
        stg_order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            (
                F.coalesce(F.sum("price"), zero) + F.coalesce(F.sum("freight_value"), zero)
            ).alias("billed")
        )
    )
    return (
        paid.join(billed, "order_id")
        .select("order_id", "paid", "billed", (F.col("paid") - F.col("billed")).alias("diff"))
        .where(F.col("diff") != 0)
    )


def distinct_sum_loss(stg_order_payments: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Orders whose payment or price total shrinks when equal values are summed once."""
    pay = (
        stg_order_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum_distinct("payment_value").alias("distinct_payment"),
            F.sum("payment_value").alias("full_payment"),
        )
    )
    price = (
        stg_order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum_distinct("price").alias("distinct_price"),
            F.sum("price").alias("full_price"),
        )
    )
    both = pay.join(price, "order_id", "full")
    return both.where(
        ~F.col("distinct_payment").eqNullSafe(F.col("full_payment"))
        | ~F.col("distinct_price").eqNullSafe(F.col("full_price"))
    ).select("order_id", "distinct_payment", "full_payment", "distinct_price", "full_price")


def installments_by_payment_type(stg_order_payments: DataFrame) -> DataFrame:
    """Payment count, installments and values per payment type."""
    return stg_order_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("payment_installments").alias("mean_installments"),
        F.max("payment_installments").alias("max_installments"),
        F.sum("payment_value").alias("total_value"),
        decimal_mean("payment_value").alias("mean_value"),
    )


def top_sellers_by_revenue(stg_order_items: DataFrame, top: int = 10) -> DataFrame:
    """Sellers ranked by item revenue, every seller with rank at most ``top`` (ties kept).

    Spark applies the rank limit within each partition first, so only leading sellers are moved.
    """
    revenue = (
        stg_order_items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = revenue.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())))
    return ranked.where(F.col("rank") <= top)


def product_dimension_profile(stg_products: DataFrame) -> DataFrame:
    """Products, mean weight, mean volume and mean photo count per category."""
    volume = (
        F.col("length_cm").cast("bigint") * F.col("height_cm") * F.col("width_cm")
    ).cast("double")
    return stg_products.groupBy("category_name").agg(
        F.count_distinct("product_id").alias("products"),
        F.avg("weight_g").alias("mean_weight_g"),
        F.avg(volume).alias("mean_volume_cm3"),
        F.avg("photos_qty").alias("mean_photos"),
    )


def geolocation_zip_summary(raw_geolocation: DataFrame) -> DataFrame:
    """Distinct points, mean coordinates and distinct states per zip prefix."""
    points = raw_geolocation.distinct().where(F.col("geolocation_zip_code_prefix").isNotNull())
    return points.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    ).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("geolocation_lat").alias("mean_lat"),
        F.avg("geolocation_lng").alias("mean_lng"),
        F.count_distinct("geolocation_state").alias("states"),
    )


def seller_locations(stg_sellers: DataFrame, zip_summary: DataFrame) -> DataFrame:
    """Each staged seller with the mean coordinates and point count of its zip prefix."""
    return stg_sellers.join(
        zip_summary, stg_sellers["zip_code"] == zip_summary["zip_code_prefix"], "left"
    ).select("seller_id", "zip_code", "mean_lat", "mean_lng", "points")


def customer_state_revenue(mart: DataFrame) -> DataFrame:
    """Orders, delivered orders, delivered revenue and distinct persons per customer state."""
    delivered = F.col("order_status") == F.lit(DELIVERED)
    return mart.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.sum(F.when(delivered, F.col("total_payment"))).cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("customer_unique_id").alias("persons"),
    )


def review_response_time(stg_order_reviews: DataFrame) -> DataFrame:
    """Reviews, answered reviews and mean answer time in hours per review score."""
    answered = F.col("created_at").isNotNull() & F.col("answered_at").isNotNull()
    return stg_order_reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        F.avg(hours_between("created_at", "answered_at")).alias("mean_hours"),
    )


def order_time_range(raw_orders: DataFrame) -> DataFrame:
    """Earliest and latest purchase time over all raw orders."""
    return raw_orders.agg(
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency table of a column's non-null values, largest count first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column))
    )


def order_status_counts(raw_orders: DataFrame) -> DataFrame:
    """Raw order statuses (exact text) with their row counts."""
    return value_counts(raw_orders, "order_status", "orders")


def distinct_persons_approx(stg_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per state from mergeable HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per state, so the estimate scales to any number of
    persons; ``rsd`` is the target relative standard deviation.
    """
    return stg_customers.groupBy("state").agg(
        F.approx_count_distinct("customer_unique_id", rsd=rsd).alias("persons")
    )


def delivery_day_measures(stg_orders: DataFrame) -> DataFrame:
    """Days to delivery of each delivered order, as calendar midnights and as elapsed days.

    From 23:00 to 01:00 the next day is 1 calendar day but 0 elapsed days; elapsed days round
    toward minus infinity, so a delivery one hour before the order counts -1.
    """
    kept = stg_orders.where(
        (F.col("order_status") == F.lit(DELIVERED))
        & F.col("ordered_at").isNotNull()
        & F.col("delivered_at").isNotNull()
    )
    return kept.select(
        "order_id",
        "ordered_at",
        "delivered_at",
        calendar_days("ordered_at", "delivered_at").alias("calendar_days"),
        elapsed_days("ordered_at", "delivered_at").alias("elapsed_days"),
    )


def delivery_time_distribution(delivery: DataFrame) -> DataFrame:
    """Delivered orders per number of calendar days to delivery, with delays and share.

    One row per ``actual_delivery_days`` value: orders (distinct non-null order ids with that
    value), delayed_orders (those flagged late) and share of all such orders. The item rows of
    the delivery mart are first reduced to one row per (days, order).
    """
    per_order = _per_order_delay(delivery, ["actual_delivery_days"])
    counts = _order_counts(per_order, ["actual_delivery_days"])
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "actual_delivery_days",
        "orders",
        "delayed_orders",
        F.try_divide(F.col("orders").cast("double"), total).alias("share"),
    )


def seller_shipping_sla(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, how many after their shipping limit, how late.

    Each staged item is joined to its staged order rows (equality join on order_id, so an
    order with two staged rows repeats its items). handed_over counts rows with both the
    carrier time and the item's shipping limit; late those whose carrier time is strictly
    later; mean_hours_late averages the excess over late rows. A hot seller is reduced by
    partial aggregation before the shuffle.
    """
    orders = stg_orders.select("order_id", "shipped_at")
    items = stg_order_items.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", "shipping_limit_date"
    )
    joined = items.join(orders, "order_id")
    both = F.col("shipped_at").isNotNull() & F.col("shipping_limit_date").isNotNull()
    late = F.col("shipped_at") > F.col("shipping_limit_date")
    counts = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(both).alias("handed_over"),
        F.count_if(late).alias("late"),
        F.avg(F.when(late, hours_between("shipping_limit_date", "shipped_at"))).alias(
            "mean_hours_late"
        ),
    )
    return counts.select(
        "seller_id",
        "items",
        "handed_over",
        "late",
        F.try_divide(F.col("late").cast("double"), F.col("handed_over")).alias("late_share"),
        "mean_hours_late",
    )


def fulfilment_stage_hours(stg_orders: DataFrame) -> DataFrame:
    """Mean hours spent in each fulfilment stage, per purchase month.

    Stages: purchase to approval, approval to carrier hand-over, hand-over to delivery. Each
    mean covers the staged order rows that have both ends of its stage; negative spans
    (recorded out of order) are kept so they stay visible.
    """
    return (
        stg_orders.withColumn("month", F.trunc(F.to_date("ordered_at"), "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(hours_between("ordered_at", "approved_at")).alias("approval_hours"),
            F.avg(hours_between("approved_at", "shipped_at")).alias("handover_hours"),
            F.avg(hours_between("shipped_at", "delivered_at")).alias("transit_hours"),
        )
    )
