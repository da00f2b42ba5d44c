"""CSV reading, the landing manifest, the daily load and refresh, JDBC and named tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from tests.fixtures import edge_rows, frames
from tradewind.plans import refresh
from tradewind.sources.schemas import RAW_SCHEMAS
from tradewind.sources.tables import RawTables, materialize

# A made-up file with a quoted comma, a quoted line break and doubled quotes.
MALFORMED = (
    "id,zip,score,msg,at\n"
    '1,01037,5,"a, b",2020-01-01 10:00:00\n'
    '2,02000,4,"line1\nline2, x,2020-01-01 00:00:00",2020-01-01 10:00:00\n'
    '3,03000,3,"say ""hi"", ok",2020-01-01 10:00:00\n'
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_materialize_twice_leaves_one_copy(spark, scratch):
    df = frames(spark, edge_rows())["raw_orders"]
    path = os.path.join(scratch, "published")
    materialize(df, "published_orders", "table", path=path)
    back = materialize(df, "published_orders", "table", path=path)
    assert back.count() == df.count()
    view = materialize(df.where(F.col("order_id") == "o2"), "orders_view", "view")
    assert view.count() == 1


def test_stored_schema_mismatch_is_reported(spark, scratch):
    from tradewind.sources.tables import check_stored_schema

    path = os.path.join(scratch, "raw_sellers.parquet")
    spark.createDataFrame([("s1", 1037)], "seller_id string, seller_zip_code_prefix int").write.parquet(path)
    with pytest.raises(ValueError, match="seller_zip_code_prefix \\(int\\).*seller_city \\(missing\\)"):
        check_stored_schema(spark, path, RAW_SCHEMAS["raw_sellers"])


def test_replaced_table_without_a_column_fails_by_name(spark, scratch):
    from tradewind.sources.schemas import RAW_SCHEMAS
    from tradewind.sources.tables import RawTables

    sellers = spark.createDataFrame([("s", "01000", "sao paulo", "SP")], RAW_SCHEMAS["raw_sellers"])
    sellers.write.parquet(f"{scratch}/raw_sellers.parquet")
    assert RawTables(spark, scratch).sellers.count() == 1
    sellers.drop("seller_state").write.mode("overwrite").parquet(f"{scratch}/raw_sellers.parquet")
    with pytest.raises(ValueError, match="seller_state"):
        RawTables(spark, scratch).sellers
