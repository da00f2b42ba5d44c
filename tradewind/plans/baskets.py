"""Which product categories the same persons buy, as frequent sets with their lift."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.sources.tables import write_shared


def person_categories(
    stg_orders: DataFrame, stg_customers: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """``customer_unique_id, categories``: the different categories of all products a person ordered, whatever the status."""
    persons = stg_customers.where("customer_unique_id is not null").select("customer_id", "customer_unique_id")
    categories = stg_products.where("category_name is not null").select("product_id", "category_name")
    bought = (
        stg_order_items.select("order_id", "product_id")
        .join(categories, "product_id")
        .join(stg_orders.select("order_id", "customer_id"), "order_id")
        .join(persons, "customer_id")
    )
    return bought.groupBy("customer_unique_id").agg(F.collect_set("category_name").alias("categories"))


def categories_bought_together(baskets: DataFrame, one_in: int = 1000) -> DataFrame:
    """Sets of two or more categories that at least one in ``one_in`` persons have in full.

    ``lift`` compares a set's share of persons with what the single shares would give by chance. FP-growth spreads the
    search by category, and finds each set once. Single categories are at most ``one_in`` times a person's mean number.
    """
    baskets = write_shared(baskets, "category-baskets")
    persons = baskets.count()
    schema = "categories array<string>, persons bigint, share double, lift double"
    if not persons:
        return baskets.sparkSession.createDataFrame([], schema)
    # The search takes a fraction, which rounding could push past a whole number; the exact rule follows.
    model = FPGrowth(itemsCol="categories", minSupport=max(0.0, (persons / one_in - 0.5) / persons)).fit(baskets)
    found = model.freqItemsets.where(F.col("freq") * one_in >= persons).select(
        F.array_sort("items").alias("categories"), F.col("freq").alias("persons")
    )
    found = write_shared(found, "category-sets")
    share = F.col("persons") / F.lit(persons)
    singles = found.where(F.size("categories") == 1).select(F.col("categories")[0].alias("category"), share.alias("single_share"))
    return (
        found.where(F.size("categories") > 1)
        .withColumn("category", F.explode("categories"))
        .join(singles, "category")
        .groupBy("categories", "persons")
        .agg(F.product("single_share").alias("by_chance"))
        .select("categories", "persons", share.alias("share"), (share / F.col("by_chance")).alias("lift"))
    )
