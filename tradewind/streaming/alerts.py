"""Alerts on orders that pass their estimated delivery time undelivered, while orders still stream in.

The clock is the latest purchase time that has arrived, kept by Spark as the stream's watermark. Orders are kept in
groups, each with a timer at its next estimate, so an order is reported although no further row of it arrives. Its rows
may come in any order and any number of times: the state holds only the latest estimate, the earliest delivery and
whether the order was called off.

Every change of an order's report is appended to a stored table with a counter per order; ``standing_alerts`` reads the
reports that stand. The file sink commits each batch once, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tradewind.operators.staging import rename_orders
from tradewind.sources.schemas import RAW_ORDERS
from tradewind.streaming.ingest import read_stream

CALLED_OFF = ("canceled", "unavailable")
# What stands for "none" in microseconds: before every estimate, after every delivery.
NO_ESTIMATE, NO_DELIVERY = -(2**63), 2**63 - 1
CHANGE = "order_id string, change bigint, stands boolean, estimate bigint, delivery bigint"
FACTS = ["order_id", "estimate", "delivery", "called_off"]
STATE = {"order_id": object, "estimate": "int64", "delivery": "int64", "called_off": bool, "change": "int64", "stands": bool}
# Groups of orders whose state is kept and decided together. A stream keeps the number it began with.
GROUPS = 1024
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    seconds = F.expr(f"cast(cast({time} - timestamp_ntz'1970-01-01' as interval second) as decimal(20, 6))")
    return (seconds * 1_000_000).cast("bigint")


def _time(micros: str) -> Column:
    """The reverse of ``_micros``."""
    return F.expr(f"timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, cast({micros} / 1000000BD as decimal(18, 6)))")


class OverdueOrders(StatefulProcessor):
    """Decides which orders of a group are reported, on each batch of their rows and when an estimate has passed.

    A group's orders are decided together, on columns, as a call per order would take far longer than its decision.
    """

    def init(self, handle) -> None:
        self._handle = handle
        self._group = handle.getValueState("group", "orders binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = [batch.loc[batch["order_id"].notna(), FACTS] for batch in rows]
        yield from self._decide(arrived, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._decide([], timerValues)

    def _known(self) -> pd.DataFrame:
        stored = self._group.get()
        if stored is None:
            return pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in STATE.items()})
        return pa.ipc.open_stream(bytes(stored[0])).read_all().to_pandas()

    def _decide(self, arrived: list[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        known = self._known()
        rows = pd.concat([known[FACTS], *arrived], ignore_index=True)
        if rows.empty:
            return
        # Known orders come first and keep their places.
        orders = rows.groupby("order_id", sort=False).agg({"estimate": "max", "delivery": "min", "called_off": "any"}).reset_index()
        added = len(orders) - len(known)
        change = np.append(known["change"].to_numpy(np.int64), np.zeros(added, np.int64))
        stood = np.append(known["stands"].to_numpy(bool), np.zeros(added, bool))
        moved = np.ones(len(orders), bool)
        moved[: len(known)] = (orders[["estimate", "delivery"]].to_numpy()[: len(known)] != known[["estimate", "delivery"]].to_numpy()).any(axis=1)

        estimate = orders["estimate"].to_numpy()
        open_at_estimate = (estimate != NO_ESTIMATE) & (orders["delivery"].to_numpy() > estimate) & ~orders["called_off"].to_numpy(bool)
        due = estimate // 1000 + 1
        passed = due <= timer_values.getCurrentWatermarkInMs()
        if (waiting := open_at_estimate & ~passed).any():
            self._handle.registerTimer(int(due[waiting].min()))
        stands = open_at_estimate & passed
        changed = (stands != stood) | (stands & moved)
        orders["change"], orders["stands"] = change + changed, stands
        if not orders.equals(known):
            table = pa.Table.from_pandas(orders, preserve_index=False)
            with pa.ipc.new_stream(sink := pa.BufferOutputStream(), table.schema) as writer:
                writer.write_table(table)
            self._group.update((sink.getvalue().to_pybytes(),))
        if changed.any():
            yield orders.loc[changed, ["order_id", "change", "stands", "estimate", "delivery"]]

    def close(self) -> None:
        pass


def alert_changes(orders: DataFrame, groups: int = GROUPS) -> DataFrame:
    """A stream of report changes from a stream of orders named as staged."""
    clocked = orders.withColumn("clock", F.timestamp_micros(_micros("ordered_at"))).withWatermark("clock", "0 seconds")
    # The clock column ends here: rows older than the watermark would be dropped as late if it went on.
    facts = clocked.select(
        F.pmod(F.xxhash64("order_id"), F.lit(groups)).alias("group"),
        "order_id",
        F.coalesce(_micros("estimated_delivery_at"), F.lit(NO_ESTIMATE)).alias("estimate"),
        F.coalesce(_micros("delivered_at"), F.lit(NO_DELIVERY)).alias("delivery"),
        F.coalesce(F.col("order_status").isin(*CALLED_OFF), F.lit(False)).alias("called_off"),
    )
    return facts.groupBy("group").transformWithStateInPandas(OverdueOrders(), CHANGE, "append", "eventTime")


def start_overdue_alerts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
    groups: int = GROUPS,
) -> StreamingQuery:
    """Append the report changes of streamed raw orders to the table at ``table_path``.

    Orders are kept in ``groups``; for hundreds of millions of orders use more of them, from the first start on.
    Timers need the RocksDB state store. A query takes the setting over when it starts, so the session's own is put
    back right after.
    """
    changes = alert_changes(rename_orders(read_stream(spark, source, RAW_ORDERS, max_files_per_trigger)), groups)
    writer = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start(table_path)
    finally:
        spark.conf.set(STATE_STORE, before)
    if wait:
        query.awaitTermination()
    return query


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The reports that stand after all stored changes: order, estimate and, if it came late, its delivery."""
    latest = changes.groupBy("order_id").agg(F.max(F.struct("change", "stands", "estimate", "delivery")).alias("last"))
    return latest.where("last.stands").select(
        "order_id",
        _time("last.estimate").alias("estimated_delivery_at"),
        F.when(F.col("last.delivery") != NO_DELIVERY, _time("nullif(last.delivery, 9223372036854775807)")).alias("delivered_at"),
    )
