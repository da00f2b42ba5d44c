"""Reading and publishing tables by name.

``RawTables`` reads the nine raw tables from a folder of Parquet files (one ``<name>.parquet``
per table). Reads are lazy: Catalyst prunes columns and pushes filters into each scan, so a
query touching two columns of orders reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradewind.sources.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<folder>/<name>.<fmt>`` (a file or a folder of part files)."""
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def table_scan(
    spark: SparkSession,
    name: str,
    folder: str | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table by name: from the catalog, from ``folder`` as Parquet, or over JDBC."""
    if jdbc_options is not None:
        return spark.read.format("jdbc").options(**jdbc_options).option("dbtable", name).load()
    if folder is not None:
        return read_table(spark, folder, name)
    return spark.table(name)


def check_stored_schema(spark: SparkSession, path: str, declared, fmt: str = "parquet") -> None:
    """Fail if the stored table lacks a declared column or stores it with another type.

    Reading with a declared schema would otherwise turn a missing column into nulls silently.
    The check reads one file footer each time, as the daily load replaces these tables.
    """
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    problems = [
        f"{f.name} ({'missing' if f.name not in stored else stored[f.name].simpleString()})"
        for f in declared.fields
        if stored.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError(f"{path}: columns differ from the declared schema: {problems}")


@dataclass
class RawTables:
    """Lazy handles on the nine raw tables of one folder.

    Tables are read with their declared schemas (columns bind by name), after a check
    that the stored columns and types match. Each table is one DataFrame per
    instance, so a plan that uses a table twice scans the same relation and Spark can reuse
    its exchanges.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _frames: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._frames:
            path = f"{self.folder.rstrip('/')}/{name}.{self.fmt}"
            check_stored_schema(self.spark, path, RAW_SCHEMAS[name], self.fmt)
            self._frames[name] = (
                self.spark.read.format(self.fmt).schema(RAW_SCHEMAS[name]).load(path)
            )
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> RawTables:
        """The same tables, but ``df`` in place of the stored table ``name``."""
        return RawTables(self.spark, self.folder, self.fmt, {**self._frames, name: df})

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def order_items(self) -> DataFrame:
        return self.table("raw_order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("raw_order_payments")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("raw_order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("raw_sellers")

    @property
    def category_translation(self) -> DataFrame:
        return self.table("raw_category_translation")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("raw_geolocation")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_SCHEMAS}


def materialize(
    df: DataFrame,
    name: str,
    kind: str = "table",
    path: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Publish ``df`` under ``name`` as a stored table or a temporary view and return it by name.

    A table replaces any earlier one of that name (``mode("overwrite")``), so publishing twice
    leaves one copy. ``path`` stores the table's files in a given folder (an external table);
    ``partition_by`` lays the files out by column for partition pruning.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)
    else:
        raise ValueError("kind must be 'table' or 'view'")
    return spark.table(name)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return a reader of what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_shared(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    For results that several passes read: each pass then scans the written table instead of
    recomputing the joins behind it, and a lost executor costs a re-read.
    """
    from tradewind.session import new_work_dir

    return write_parquet(df, new_work_dir(df.sparkSession, purpose))
