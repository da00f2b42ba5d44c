"""Which new orders will arrive after their estimate, learnt from past deliveries.

A logistic regression over facts known at purchase: how the promised time compares with what the
route between the two states usually takes, and the order's size, value and weight. It is fitted by
Spark over all orders whose outcome was known at a split time, and its probabilities are used as they
are, since an unpenalised fit reproduces the share of late orders.

Outcomes of the latest purchases before the split are left out: of those, only the quick deliveries
are known, which would make lateness look rarer than it is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.expressions import delay_flag, hours_between
from tradewind.sources.tables import write_shared

# Days by which the promised time exceeds the route's usual time, where the risk curve may bend.
BENDS = (-5, 0, 5, 10, 15, 25)
# A route's mean delivery time counts as much as this many deliveries at the overall mean.
ROUTE_PRIOR = 100


def purchase_facts(
    stg_orders: DataFrame, stg_customers: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame, stg_sellers: DataFrame
) -> DataFrame:
    """One row per order id with what was known at purchase, and its delivery time for learning.

    Several versions of an order count as one: the latest purchase and estimate, the first delivery.
    """
    states = stg_customers.groupBy("customer_id").agg(F.min("state").alias("customer_state"))
    orders = stg_orders.where("order_id is not null").join(states, "customer_id", "left").groupBy("order_id").agg(
        F.max("ordered_at").alias("ordered_at"), F.max("estimated_delivery_at").alias("estimated_delivery_at"),
        F.min("delivered_at").alias("delivered_at"), F.min("customer_state").alias("customer_state"),
    )
    weights = stg_products.groupBy("product_id").agg(F.max("weight_g").alias("weight_g"))
    origins = stg_sellers.groupBy("seller_id").agg(F.min("state").alias("seller_state"))
    items = (
        stg_order_items.join(weights, "product_id", "left").join(origins, "seller_id", "left").groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"), F.sum("price").cast("double").alias("price"),
            F.sum("freight_value").cast("double").alias("freight"), F.sum("weight_g").cast("double").alias("weight"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    return orders.join(items, "order_id", "left")


def _features(usual_slack: float) -> dict[str, Column]:
    """Numbers without nulls; an order without an estimate gets the usual slack."""
    slack = F.coalesce(F.col("promised") - F.col("route_days"), F.lit(usual_slack))
    bends = {f"slack_over_{b}": F.greatest(slack - b, F.lit(0.0)) for b in BENDS}
    sizes = {c: F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")) for c in ("items", "price", "freight", "weight")}
    same_state = F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False)).cast("double")
    return {"slack": slack, **bends, **sizes, "same_state": same_state}


def late_delivery_risk(facts: DataFrame, split: dt.datetime, settled_days: int = 60) -> DataFrame:
    """``order_id`` and ``risk`` of arriving late for every order of ``purchase_facts`` bought at or after ``split``.

    Learns from orders bought ``settled_days`` or more before the split and delivered before it; if there are none,
    from all those delivered before it. Without any, every order has risk 0.5.
    """
    split_at = F.lit(split).cast("timestamp_ntz")
    facts = write_shared(facts.withColumn("promised", hours_between("ordered_at", "estimated_delivery_at") / 24), "purchase-facts")
    scored = facts.where(F.col("ordered_at") >= split_at)
    past = facts.where((F.col("ordered_at") < split_at) & (F.col("delivered_at") < split_at) & F.col("promised").isNotNull())
    settled = past.where(F.col("ordered_at") < split_at - F.make_dt_interval(F.lit(settled_days)))
    past = past if settled.isEmpty() else settled
    days = hours_between("ordered_at", "delivered_at") / 24
    overall, promised = past.agg(F.avg(days), F.avg("promised")).first()
    if overall is None:
        return scored.select("order_id", F.lit(0.5).alias("risk"))

    routes = past.groupBy("seller_state", "customer_state").agg(
        ((F.sum(days) + ROUTE_PRIOR * overall) / (F.count(days) + ROUTE_PRIOR)).alias("route_mean")
    )
    routes = write_shared(routes.toDF("from_state", "to_state", "route_mean"), "route-days")
    features = _features(promised - overall)

    def described(orders: DataFrame) -> DataFrame:
        on_route = F.col("seller_state").eqNullSafe(F.col("from_state")) & F.col("customer_state").eqNullSafe(F.col("to_state"))
        return orders.join(routes, on_route, "left").withColumn("route_days", F.coalesce("route_mean", F.lit(overall)))

    late = delay_flag("delivered_at", "estimated_delivery_at").cast("double").alias("late")
    rows = write_shared(described(past).select(late, *[x.alias(name) for name, x in features.items()]), "risk-features")
    model = LogisticRegression(labelCol="late", maxIter=100).fit(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows))
    # The fitted curve as one expression, so that scoring is a projection.
    terms = [x * F.lit(float(c)) for x, c in zip(features.values(), model.coefficients, strict=True)]
    score = reduce(Column.__add__, terms, F.lit(float(model.intercept)))
    return described(scored).select("order_id", (1 / (1 + F.exp(-score))).alias("risk"))
