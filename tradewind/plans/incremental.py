"""Fold newly landed raw rows into the stored marts instead of rebuilding them.

``apply_load`` takes the raw rows of one load under a name of the caller's choice. It finds the
orders that these rows touch, derives their mart rows anew from all loads so far, and replaces
the purchase months in which they lie. Other months are not read, and other orders of a replaced
month are carried over as they are.

The order and delivery marts are stored by purchase month. The person-level marts are rewritten
by one grouped pass over the order mart, without any join: the day that recency counts to moves
with every load, and so does every row.

The first load has nothing to carry over and writes the marts directly. In later ones a month's new
contents are first written beside the mart, and only then put in place. A load that
stopped is finished by applying it again under its name; until then no other load is taken. A load
that was already applied changes nothing, under its own name or another.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import staging
from tradewind.plans import marts
from tradewind.sources.landing import list_files

MONTH = "purchase_month"
# Raw table and columns of each staged table. Repeated rows are kept here and removed where the marts are derived.
STAGED = {
    "stg_orders": ("raw_orders", staging.ORDERS_COLUMNS),
    "stg_customers": ("raw_customers", staging.CUSTOMERS_COLUMNS),
    "stg_order_payments": ("raw_order_payments", staging.ORDER_PAYMENTS_COLUMNS),
    "stg_order_items": ("raw_order_items", staging.ORDER_ITEMS_COLUMNS),
    "stg_sellers": ("raw_sellers", staging.SELLERS_COLUMNS),
}


def _written(spark: SparkSession, path: str) -> bool:
    return any(name == "_SUCCESS" for name, _ in list_files(spark, path))


def read_mart(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """A stored mart as of the last load that was applied."""
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/marts/{name}.parquet").drop(MONTH)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read it back. Ids fill most of these tables, and zstd halves hexadecimal ones."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _purchase_month() -> Column:
    return F.coalesce(F.date_format("ordered_at", "yyyy-MM"), F.lit("unknown")).alias(MONTH)


def _of_orders(df: DataFrame, changed: DataFrame | None) -> DataFrame:
    """The rows of the changed orders (None: all are); those without an order id count as one order."""
    if changed is None:
        return df
    return df.join(changed, df["order_id"].eqNullSafe(changed["changed_id"]), "left_semi")


def _ids(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [df.select(F.col("order_id").alias("changed_id")) for df in parts]).distinct()


class _Load:
    """One load's folders and the staged rows of this load and of all so far."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, name: str):
        self.spark, self.name = spark, name
        self.base = warehouse_dir.rstrip("/")
        self.folder = f"{self.base}/loads/{name}"
        self.first = not list_files(spark, f"{self.base}/loads/done")

    def stage(self, raw: Mapping[str, DataFrame]) -> None:
        for model, (table, columns) in STAGED.items():
            _write(staging.project_rename(raw[table], columns), f"{self.base}/staging/{model}.parquet/load={self.name}")

    def new(self, model: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/staging/{model}.parquet/load={self.name}")

    def all(self, model: str) -> DataFrame:
        return self.spark.read.schema(self.new(model).schema).parquet(f"{self.base}/staging/{model}.parquet/load=*")

    def replace_months(self, name: str, rebuilt: DataFrame, changed: DataFrame | None) -> None:
        """Put the ``rebuilt`` rows into the stored mart, beside the other orders of their months."""
        target, ahead = f"{self.base}/marts/{name}.parquet", f"{self.folder}/{name}"
        rebuilt = rebuilt.withColumn(MONTH, _purchase_month())
        if changed is not None:
            # The carried rows are written last, so both tables are whole once these are.
            if not _written(self.spark, f"{ahead}-carried.parquet"):
                months = [r[0] for r in _write(rebuilt, f"{ahead}-rebuilt.parquet").select(MONTH).distinct().collect()]
                stored = self.spark.read.schema(rebuilt.schema).parquet(target).where(F.col(MONTH).isin(months))
                others = stored.join(changed, stored["order_id"].eqNullSafe(changed["changed_id"]), "left_anti")
                _write(others, f"{ahead}-carried.parquet")
            rebuilt = self.spark.read.schema(rebuilt.schema).parquet(f"{ahead}-rebuilt.parquet", f"{ahead}-carried.parquet")
        # A shuffle by month would give fewer files, but move the whole mart once more.
        writer = rebuilt.write.mode("overwrite").option("compression", "zstd").partitionBy(MONTH)
        writer.option("partitionOverwriteMode", "static" if changed is None else "dynamic").parquet(target)


def _check_order(spark: SparkSession, base: str, name: str) -> None:
    """Fail if another load was begun and not finished: its months may be half in place."""
    begun = {entry for entry, _ in list_files(spark, f"{base}/loads/begun")}
    done = {entry for entry, _ in list_files(spark, f"{base}/loads/done")}
    if begun - done - {name}:
        raise ValueError(f"finish these loads first by applying them again: {sorted(begun - done - {name})}")


def _mark(spark: SparkSession, path: str) -> None:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, True).close()


def apply_load(spark: SparkSession, warehouse_dir: str, name: str, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Fold the raw tables of the load ``name`` into the marts and return the order mart.

    ``raw`` holds the raw tables that the marts are built from, each with the rows that landed, maybe none. The
    first load creates the marts.
    """
    load = _Load(spark, warehouse_dir, name)
    _check_order(spark, load.base, name)
    if any(entry == name for entry, _ in list_files(spark, f"{load.base}/loads/done")):
        return read_mart(spark, warehouse_dir, "mart_orders")
    _mark(spark, f"{load.base}/loads/begun/{name}")
    load.stage(raw)

    orders, items, changed = load.all("stg_orders"), load.all("stg_order_items"), None
    customers = load.all("stg_customers")
    if not load.first:
        of_customers = orders.join(load.new("stg_customers").select("customer_id"), "customer_id", "left_semi")
        touching = [load.new(model) for model in ("stg_orders", "stg_order_payments", "stg_order_items")]
        changed = _write(_ids([*touching, of_customers]), f"{load.folder}/changed-orders.parquet")
        customers = customers.join(_of_orders(orders, changed).select("customer_id"), "customer_id", "left_semi")
    payments = _of_orders(load.all("stg_order_payments"), changed)
    rebuilt = marts.mart_orders(_of_orders(orders, changed).distinct(), customers.distinct(), payments, _of_orders(items, changed))
    load.replace_months("mart_orders", rebuilt, changed)
    mart = read_mart(spark, warehouse_dir, "mart_orders")

    if not load.first:
        # A seller's row reaches all orders with its items.
        of_sellers = items.join(load.new("stg_sellers").select("seller_id"), "seller_id", "left_semi")
        changed = _write(changed.union(_ids([of_sellers])).distinct(), f"{load.folder}/changed-deliveries.parquet")
    sellers = load.all("stg_sellers").distinct()
    delivered = marts.mart_delivery_analysis(_of_orders(mart, changed), _of_orders(items, changed).distinct(), sellers)
    load.replace_months("mart_delivery_analysis", delivered, changed)

    rfm = _write(marts.mart_rfm(mart), f"{load.base}/marts/mart_rfm.parquet")
    _write(marts.mart_customer_segments(rfm), f"{load.base}/marts/mart_customer_segments.parquet")
    _mark(spark, f"{load.base}/loads/done/{name}")
    return mart
