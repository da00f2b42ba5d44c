"""Orders under way: how many a seller has waiting at once, and how long deliveries take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.expressions import add_days, calendar_days

CALLED_OFF = ("canceled", "unavailable")


def order_lives(stg_orders: DataFrame) -> DataFrame:
    """First purchase, hand-over and delivery time of every order that was never called off."""
    called_off = F.coalesce(F.col("order_status").isin(*CALLED_OFF), F.lit(False))
    lives = stg_orders.where("order_id is not null").groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.min("shipped_at").alias("shipped_at"),
        F.min("delivered_at").alias("delivered_at"), F.max(called_off).alias("called_off"),
    )
    return lives.where("ordered_at is not null and not called_off").drop("called_off")


def seller_open_orders(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """The most orders that each seller ever had waiting for hand-over at once, and when it first did.

    Openings and hand-overs are summed along time, first by day and then within each day, so that a
    seller with a large share of all orders is spread over as many tasks as it has days.
    """
    opened = order_lives(stg_orders).where("shipped_at is null or shipped_at > ordered_at")
    sellers = stg_order_items.where("seller_id is not null").select("order_id", "seller_id").distinct()
    spans = opened.join(sellers, "order_id")
    change = F.explode(F.array(
        F.struct(F.col("ordered_at").alias("at"), F.lit(1).alias("step"), F.col("shipped_at").isNull().cast("int").alias("stays")),
        F.struct(F.col("shipped_at").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("stays")),
    ))
    steps = spans.select("seller_id", change.alias("c")).select("seller_id", "c.*").where("at is not null")
    moments = steps.groupBy("seller_id", F.to_date("at").alias("day"), "at").agg(F.sum("step").alias("step"), F.sum("stays").alias("stays"))
    days = moments.groupBy("seller_id", "day").agg(F.sum("step").alias("day_step"))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("seller_id", "day", F.coalesce(F.sum("day_step").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("seller_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("so_far", F.sum("step").over(within)).join(days, ["seller_id", "day"])
    # Of equal numbers the earliest moment has the smallest (-number, time).
    best = F.min(F.struct((-F.col("before") - F.col("so_far")).alias("negative"), "at"))
    return counted.groupBy("seller_id").agg(best.alias("best"), F.sum("stays").alias("still_open")).select(
        "seller_id", (-F.col("best.negative")).alias("most_open"), F.col("best.at").alias("reached_at"), "still_open"
    )


def delivery_survival(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Share of orders still undelivered n days after purchase, per customer state (Kaplan-Meier).

    Orders still under way a day after the latest purchase count as long as they have lasted.
    """
    as_of = add_days(stg_orders.agg(F.max("ordered_at").alias("latest")).scalar(), 1)
    states = stg_customers.select("customer_id", F.col("state").alias("customer_state"))
    places = stg_orders.select("order_id", "customer_id").join(states, "customer_id", "left").select("order_id", "customer_state").distinct()
    lives = order_lives(stg_orders).withColumn("as_of", as_of)
    done = F.coalesce(F.col("delivered_at") <= F.col("as_of"), F.lit(False))
    end = F.when(done, F.col("delivered_at")).otherwise(F.col("as_of"))
    lives = lives.select("order_id", done.cast("int").alias("done"), F.greatest(calendar_days("ordered_at", end), F.lit(0)).alias("days"))
    lengths = lives.join(places, "order_id").groupBy("customer_state", "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("done").alias("delivered")
    )
    by_state = Window.partitionBy("customer_state")
    at_risk = F.sum("n").over(by_state.orderBy(F.desc("days")))
    lengths = lengths.withColumn("at_risk", at_risk)
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_state.orderBy("days"))
    return lengths.withColumn("share_undelivered", left).where("delivered > 0").select(
        "customer_state", "days", "at_risk", "delivered", "share_undelivered"
    )
