"""Streaming jobs over raw rows that arrive as appended Parquet files.

Each job reads its source with Structured Streaming, keeps its progress and state in a
checkpoint folder, and writes its result so that a restart resumes where it stopped: the
checkpoint records which files each micro-batch consumed and the state after it, and the sinks
are idempotent per batch (the Parquet file sink commits each batch once; a complete result
replaces the previous one). Batching does not change any result.

De-duplication by whole row keeps every distinct row seen so far in the state store, which is
sharded by row hash across tasks. For very large streams use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on local disk with
changelog checkpoints instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators.staging import rename_orders
from tradewind.sources.schemas import RAW_ORDER_PAYMENTS, RAW_ORDERS
from tradewind.functions.expressions import delay_flag


def read_stream(
    spark: SparkSession,
    source: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``source`` (a folder or a glob of files) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _replace_with_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_order_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append each newly seen raw order row, renamed as staged, to the staged orders table.

    A row identical to one already appended (whole row, nulls equal) is dropped, so the table
    equals the staged orders of everything consumed, however the stream was batched or
    restarted.
    """
    rows = rename_orders(read_stream(spark, source, RAW_ORDERS, max_files_per_trigger))
    writer = (
        rows.dropDuplicates()
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(_trigger(writer, available_now).start(), wait)


def payment_totals_stream(payments: DataFrame) -> DataFrame:
    """Running payment count and value per type over distinct payment rows."""
    return (
        payments.dropDuplicates()
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").alias("total_value"),
        )
    )


def start_payment_totals(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Maintain per-type payment totals in ``result_path``, replaced after every batch."""
    totals = payment_totals_stream(
        read_stream(spark, source, RAW_ORDER_PAYMENTS, max_files_per_trigger)
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_replace_with_batch(result_path))
        .option("checkpointLocation", checkpoint)
    )
    return _run(_trigger(writer, available_now).start(), wait)


def delay_by_state_stream(orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Running delivered and delayed order counts per customer state.

    Each delivered order with both times yields a (state, order, 'all') fact and, when late, a
    (state, order, 'delayed') fact. De-duplicating the facts in state makes the counts those of
    distinct orders, so repeated and re-sent rows never count twice. Orders without an id are not
    counted, but their state still gets a row.
    """
    staged = rename_orders(orders)
    kept = staged.where(
        (F.col("order_status") == F.lit("delivered"))
        & F.col("delivered_at").isNotNull()
        & F.col("estimated_delivery_at").isNotNull()
    )
    states = stg_customers.select("customer_id", F.col("state").alias("customer_state"))
    facts = kept.join(states, "customer_id", "left").select(
        "customer_state",
        "order_id",
        F.explode(
            F.when(
                delay_flag("delivered_at", "estimated_delivery_at"),
                F.array(F.lit("all"), F.lit("delayed")),
            ).otherwise(F.array(F.lit("all")))
        ).alias("kind"),
    )
    counts = (
        facts.dropDuplicates(["customer_state", "order_id", "kind"])
        .groupBy("customer_state")
        .agg(
            F.count_if((F.col("kind") == "all") & F.col("order_id").isNotNull()).alias("orders"),
            F.count_if((F.col("kind") == "delayed") & F.col("order_id").isNotNull()).alias("delayed_orders"),
        )
    )
    return counts.select(
        "customer_state",
        "orders",
        "delayed_orders",
        F.try_divide(F.col("delayed_orders"), F.col("orders")).alias("delay_rate"),
    )


def start_delay_by_state(
    spark: SparkSession,
    source: str,
    stg_customers: DataFrame,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Maintain per-state delivery counts in ``result_path``, replaced after every batch."""
    counts = delay_by_state_stream(
        read_stream(spark, source, RAW_ORDERS, max_files_per_trigger), stg_customers
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_with_batch(result_path))
        .option("checkpointLocation", checkpoint)
    )
    return _run(_trigger(writer, available_now).start(), wait)
