"""Staging models: each raw table renamed to the model's columns and de-duplicated.

De-duplication is by whole row (nulls compare equal), never by key: two rows that share a key
but differ anywhere both stay, so conflicting loads remain visible to the quality checks.
Each model projects to its own columns first, so nothing below the ``distinct`` reads more
than the model needs. ``distinct`` hashes the whole row, which spreads even a hot key's rows
over all partitions, and partial aggregation drops repeats before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.expressions import parse_timestamp_text, score_as_int, valid_score


def project_rename(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``source`` columns under ``target`` names, in the given order."""
    return df.select(*[F.col(source).alias(target) for target, source in columns])


ORDERS_COLUMNS = [
    ("order_id", "order_id"),
    ("customer_id", "customer_id"),
    ("order_status", "order_status"),
    ("ordered_at", "order_purchase_timestamp"),
    ("approved_at", "order_approved_at"),
    ("shipped_at", "order_delivered_carrier_date"),
    ("delivered_at", "order_delivered_customer_date"),
    ("estimated_delivery_at", "order_estimated_delivery_date"),
]

CUSTOMERS_COLUMNS = [
    ("customer_id", "customer_id"),
    ("customer_unique_id", "customer_unique_id"),
    ("zip_code", "customer_zip_code_prefix"),
    ("city", "customer_city"),
    ("state", "customer_state"),
]

ORDER_ITEMS_COLUMNS = [
    (c, c)
    for c in (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    )
]

ORDER_PAYMENTS_COLUMNS = [
    (c, c)
    for c in (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
]

PRODUCTS_COLUMNS = [
    ("product_id", "product_id"),
    ("category_name", "product_category_name"),
    ("name_length", "product_name_lenght"),
    ("description_length", "product_description_lenght"),
    ("photos_qty", "product_photos_qty"),
    ("weight_g", "product_weight_g"),
    ("length_cm", "product_length_cm"),
    ("height_cm", "product_height_cm"),
    ("width_cm", "product_width_cm"),
]

SELLERS_COLUMNS = [
    ("seller_id", "seller_id"),
    ("zip_code", "seller_zip_code_prefix"),
    ("city", "seller_city"),
    ("state", "seller_state"),
]

CATEGORY_TRANSLATION_COLUMNS = [
    ("product_category_name", "product_category_name"),
    ("category_name_english", "product_category_name_english"),
]


def rename_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows under the staged names, not yet de-duplicated (shared with streaming)."""
    return project_rename(raw_orders, ORDERS_COLUMNS)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return rename_orders(raw_orders).distinct()


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return project_rename(raw_customers, CUSTOMERS_COLUMNS).distinct()


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    return project_rename(raw_order_items, ORDER_ITEMS_COLUMNS).distinct()


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    return project_rename(raw_order_payments, ORDER_PAYMENTS_COLUMNS).distinct()


def stg_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Reviews with a valid score, the score as int and the two dates as timestamps.

    The score filter runs before the casts, so only valid digits are cast. A date that is not
    'YYYY-MM-DD HH:MM:SS' becomes null instead of failing the job.
    """
    return (
        raw_order_reviews.where(valid_score("review_score"))
        .select(
            "review_id",
            "order_id",
            score_as_int("review_score").alias("review_score"),
            F.col("review_comment_title").alias("comment_title"),
            F.col("review_comment_message").alias("comment_message"),
            parse_timestamp_text("review_creation_date").alias("created_at"),
            parse_timestamp_text("review_answer_timestamp").alias("answered_at"),
        )
        .distinct()
    )


def rejected_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """The raw review rows that staging drops for their score, exactly as received."""
    return raw_order_reviews.where(~valid_score("review_score"))


def stg_products(raw_products: DataFrame) -> DataFrame:
    return project_rename(raw_products, PRODUCTS_COLUMNS).distinct()


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    return project_rename(raw_sellers, SELLERS_COLUMNS).distinct()


def stg_category_translation(raw_category_translation: DataFrame) -> DataFrame:
    return project_rename(raw_category_translation, CATEGORY_TRANSLATION_COLUMNS).distinct()


# Staging model name -> (raw table it reads, model function), in build order.
STAGING_MODELS = {
    "stg_orders": ("raw_orders", stg_orders),
    "stg_customers": ("raw_customers", stg_customers),
    "stg_order_items": ("raw_order_items", stg_order_items),
    "stg_order_payments": ("raw_order_payments", stg_order_payments),
    "stg_order_reviews": ("raw_order_reviews", stg_order_reviews),
    "stg_products": ("raw_products", stg_products),
    "stg_sellers": ("raw_sellers", stg_sellers),
    "stg_category_translation": ("raw_category_translation", stg_category_translation),
}


def stage_models(read_raw: Callable[[str], DataFrame], names: Iterable[str] = STAGING_MODELS) -> dict[str, DataFrame]:
    """Build the named staging models, calling ``read_raw`` for the raw tables they need."""
    return {name: STAGING_MODELS[name][1](read_raw(STAGING_MODELS[name][0])) for name in names}
