"""Where goods travel: zip-prefix centroids and the distance of every delivered item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.expressions import calendar_days
from tradewind.plans.marts import delivered_with_time

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere by the haversine formula; coordinates in degrees."""
    square = lambda angle: F.pow(F.sin(F.radians(angle) / 2), 2)
    h = square(lat2 - lat1) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * square(lng2 - lng1)
    # Rounding may lift opposite points above 1; an unknown place stays null.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def zip_centroids(*geolocations: DataFrame) -> DataFrame:
    """``zip_code, lat, lng``: mean coordinates of the distinct rows of all deliveries together."""
    points = reduce(DataFrame.unionByName, geolocations).distinct()
    return points.where("geolocation_zip_code_prefix is not null").groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def seller_state_distance(
    stg_orders: DataFrame, stg_customers: DataFrame, stg_order_items: DataFrame, stg_sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Distance between seller and customer for every delivered item, beside its delivery days.

    The distance is null where a zip prefix has no known place. Repeated and conflicting rows give one row for each
    different combination of places.
    """
    orders = stg_orders.where(delivered_with_time(stg_orders)).select(
        "order_id", "customer_id", calendar_days("ordered_at", "delivered_at").alias("delivery_days")
    )
    customers = stg_customers.select("customer_id", F.col("zip_code").alias("customer_zip_code"), F.col("state").alias("customer_state"))
    sellers = stg_sellers.select("seller_id", F.col("zip_code").alias("seller_zip_code"), F.col("state").alias("seller_state"))
    trips = (
        orders.join(stg_order_items.select("order_id", "order_item_id", "seller_id"), "order_id")
        .join(customers, "customer_id", "left").join(sellers, "seller_id", "left")
        .select("order_id", "order_item_id", "seller_id", "seller_zip_code", "seller_state", "customer_zip_code", "customer_state", "delivery_days")
        .distinct()
    )
    placed = trips.join(centroids.toDF("seller_zip_code", "lat1", "lng1"), "seller_zip_code", "left")
    placed = placed.join(centroids.toDF("customer_zip_code", "lat2", "lng2"), "customer_zip_code", "left")
    distance = great_circle_km(*map(F.col, ("lat1", "lng1", "lat2", "lng2")))
    return placed.select(*trips.columns, distance.alias("distance_km"))
