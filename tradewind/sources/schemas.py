"""Declared schemas of the nine raw marketplace tables.

Column names are the source's own, typos included (``lenght``). Zip prefixes are text so
leading zeros survive; money is ``decimal(18,2)`` so sums and thresholds are exact; times are
timestamps without zone. Reviews are all text because their landing file can hold malformed
scores and dates, which staging validates.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _struct(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

RAW_CUSTOMERS = _struct(
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

RAW_ORDER_ITEMS = _struct(
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

RAW_ORDER_PAYMENTS = _struct(
    ("order_id", T.StringType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", MONEY),
)

RAW_ORDER_REVIEWS = _struct(
    ("review_id", T.StringType()),
    ("order_id", T.StringType()),
    ("review_score", T.StringType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", T.StringType()),
    ("review_answer_timestamp", T.StringType()),
)

RAW_PRODUCTS = _struct(
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_name_lenght", T.IntegerType()),
    ("product_description_lenght", T.IntegerType()),
    ("product_photos_qty", T.IntegerType()),
    ("product_weight_g", T.IntegerType()),
    ("product_length_cm", T.IntegerType()),
    ("product_height_cm", T.IntegerType()),
    ("product_width_cm", T.IntegerType()),
)

RAW_SELLERS = _struct(
    ("seller_id", T.StringType()),
    ("seller_zip_code_prefix", T.StringType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
)

RAW_CATEGORY_TRANSLATION = _struct(
    ("product_category_name", T.StringType()),
    ("product_category_name_english", T.StringType()),
)

RAW_GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", T.StringType()),
    ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()),
    ("geolocation_city", T.StringType()),
    ("geolocation_state", T.StringType()),
)

# Raw table name -> declared schema, in load order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_order_payments": RAW_ORDER_PAYMENTS,
    "raw_order_reviews": RAW_ORDER_REVIEWS,
    "raw_products": RAW_PRODUCTS,
    "raw_sellers": RAW_SELLERS,
    "raw_category_translation": RAW_CATEGORY_TRANSLATION,
    "raw_geolocation": RAW_GEOLOCATION,
}

RAW_TABLES = tuple(RAW_SCHEMAS)
