"""Order-grain rollups of payments and items, aggregated before they are joined to orders.

Aggregating first keeps a join from multiplying payments by items, and gives each rollup one
row per order, which lets Catalyst drop the join entirely from queries that use none of its
columns.

The warehouse model sums *distinct* values: two equal payments of one order count once, and two
items at 40.00 total 40.00. Distinct aggregates ignore repeated rows, so these rollups give the
same result on raw rows as on staged ones; callers may skip the whole-row de-duplication (and
its shuffle) in front of them. Spark evaluates several distinct aggregates by expanding each row
once per aggregate and grouping on (order, value); partial aggregation runs on the map side, so
even an order holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decimal_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a double: the exact decimal sum divided by the count.

    Null when no value is present.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: sum of distinct payment values, distinct sequence numbers, greatest type.

    ``payment_type`` is the alphabetically greatest type ('voucher' beats 'credit_card'), not
    the type of the largest payment. Rows with a null ``order_id`` form one group.
    """
    return payments.groupBy("order_id").agg(
        F.sum_distinct("payment_value").alias("total_payment"),
        F.count_distinct("payment_sequential").alias("payment_count"),
        F.max("payment_type").alias("payment_type"),
    )


def payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Per order: the plain sum of every staged payment row, equal values included.

    Unlike ``payment_rollup`` this needs de-duplicated input, as a repeated row would add twice.
    """
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.count_distinct("payment_sequential").alias("payment_count"),
        F.max("payment_type").alias("payment_type"),
    )


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: distinct item numbers and the sums of distinct prices and freight values."""
    return items.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("item_count"),
        F.sum_distinct("price").alias("total_price"),
        F.sum_distinct("freight_value").alias("total_freight"),
    )
