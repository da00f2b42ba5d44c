"""The nearest sellers of every customer zip prefix, found by descending a tree of boxes.

Places are points on the unit sphere, so neither the poles nor the date line need special care, and nearer by straight
line is nearer over ground. Seller places are grouped into cubes of three sizes. Starting from the largest cubes, each
prefix keeps those that may hold one of its nearest sellers: a cube goes once enough sellers are surely nearer than its
closest corner. The cubes inside the kept ones follow by an equality join. So a prefix meets only a few cubes a level,
wherever it lies and however many sellers a city has, and the result is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.plans.routes import great_circle_km
from tradewind.sources.tables import write_shared

AXES = ("x", "y", "z")
# Cubes along an axis of the sphere's bounding box, largest cubes first: edges of about 1,600, 100 and 6 km.
LEVELS = (8, 128, 2048)


def _on_sphere(centroids: DataFrame) -> DataFrame:
    """``zip_code, lat, lng`` of known places with their coordinates on the unit sphere."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return centroids.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "zip_code", "lat", "lng",
        (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"),
    )


def _cube(per_axis: int) -> Column:
    """Number of the cube that holds a point."""
    steps = [F.least(F.floor((F.col(axis) + 1) / 2 * per_axis), F.lit(per_axis - 1)) for axis in AXES]
    return reduce(lambda number, step: number * per_axis + step, steps)


def _squared(distances: list[Column]) -> Column:
    return reduce(Column.__add__, [d * d for d in distances])


def _may_hold_nearest(pairs: DataFrame, count: int) -> DataFrame:
    """The boxes of each prefix that can hold one of its ``count`` nearest sellers.

    ``surely`` is the distance within which ``count`` different sellers certainly lie. The margin covers rounding only.
    """
    lowest = _squared([F.greatest(F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}"), F.lit(0.0)) for a in AXES])
    highest = _squared([F.greatest(F.abs(F.col(f"min_{a}") - F.col(a)), F.abs(F.col(f"max_{a}") - F.col(a))) for a in AXES])
    prefix = Window.partitionBy("customer_zip_code")
    counted = pairs.withColumns({"lowest": lowest, "highest": highest}).withColumn(
        "within", F.sum("sellers").over(prefix.orderBy("highest"))
    )
    surely = F.min(F.when(F.col("within") >= count, F.col("highest"))).over(prefix)
    kept = counted.withColumn("surely", surely).where("surely is null or lowest <= surely * (1 + 1e-9) + 1e-18")
    return kept.select("customer_zip_code", "lat", "lng", *AXES, "box")


def nearest_sellers(stg_customers: DataFrame, stg_sellers: DataFrame, centroids: DataFrame, count: int = 5) -> DataFrame:
    """Sellers of rank ``count`` or better by distance from each customer zip prefix; ties at the cut stay.

    Prefixes without known coordinates are left out. A seller with several zip codes counts at the nearest.
    """
    places = write_shared(_on_sphere(centroids), "zip-places")
    addresses = stg_sellers.where("seller_id is not null").select("seller_id", "zip_code").distinct().join(
        places.select("zip_code"), "zip_code"
    )
    addresses = write_shared(addresses, "seller-addresses")
    # Each seller is counted at one of its places only, so that the counts never exceed the different sellers.
    counted = addresses.groupBy("seller_id").agg(F.min("zip_code").alias("zip_code")).groupBy("zip_code").count()
    sold_from = addresses.select("zip_code").distinct().join(counted, "zip_code", "left").join(places, "zip_code")
    sold_from = write_shared(
        sold_from.select(
            "zip_code", *AXES, F.coalesce("count", F.lit(0)).alias("sellers"), *[_cube(n).alias(f"cube_{n}") for n in LEVELS]
        ),
        "seller-places",
    )
    extent = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("min", F.min), ("max", F.max))]
    boxes = lambda inner, outer: sold_from.groupBy(inner.alias("inner"), outer.alias("box")).agg(F.sum("sellers").alias("sellers"), *extent)

    prefixes = stg_customers.select("zip_code").distinct().join(places, "zip_code").withColumnRenamed("zip_code", "customer_zip_code")
    found = prefixes.withColumn("box", F.lit(0))
    steps = [F.lit(0), *[F.col(f"cube_{n}") for n in LEVELS], F.col("zip_code")]
    for outer, inner in zip(steps, steps[1:]):
        inside = boxes(inner, outer)
        if outer is steps[0]:
            # At most 8 * 8 * 8 cubes.
            inside = F.broadcast(inside)
        found = _may_hold_nearest(found.join(inside, "box").drop("box").withColumnRenamed("inner", "box"), count)

    there = places.select(F.col("zip_code").alias("box"), F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    sellers = addresses.select("seller_id", F.col("zip_code").alias("box"))
    distance = great_circle_km(F.col("lat"), F.col("lng"), F.col("seller_lat"), F.col("seller_lng"))
    measured = (
        found.join(there, "box").withColumn("distance_km", distance).join(sellers, "box")
        .groupBy("customer_zip_code", "seller_id").agg(F.min("distance_km").alias("distance_km"))
    )
    rank = F.rank().over(Window.partitionBy("customer_zip_code").orderBy("distance_km"))
    return measured.withColumn("rank", rank).where(F.col("rank") <= count)
