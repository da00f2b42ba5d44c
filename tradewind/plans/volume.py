"""Days on which a customer state's daily number of orders moves to a new lasting level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT = "customer_state string, changed_on date, mean_before double, mean_after double"


def daily_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """``customer_state, day, orders``: different orders of each day that has any, days counted from the first purchase.

    ``first_day`` and ``days`` tell on every row which days all orders together span.
    """
    span = stg_orders.agg(
        F.struct(F.min("ordered_at").cast("date").alias("first_day"), F.max("ordered_at").cast("date").alias("last_day"))
    ).scalar()
    states = stg_customers.where("state is not null").select("customer_id", F.col("state").alias("customer_state"))
    placed = stg_orders.where("order_id is not null and ordered_at is not null").select(
        "customer_id", "order_id", F.col("ordered_at").cast("date").alias("date")
    )
    # Repeats go before the count, so a busy state's orders are counted by many tasks.
    counts = placed.join(states, "customer_id").select("customer_state", "date", "order_id").distinct().groupBy("customer_state", "date").count()
    return counts.select(
        "customer_state",
        F.date_diff("date", span["first_day"]).alias("day"),
        F.col("count").alias("orders"),
        span["first_day"].alias("first_day"),
        (F.date_diff(span["last_day"], span["first_day"]) + 1).alias("days"),
    )


def level_starts(orders: np.ndarray, shortest: int) -> list[int]:
    """First days of the runs, after the first run, that explain the daily counts best.

    Each run counts as Poisson with its own mean, and each change costs twice the logarithm of the number of days. The
    best division of the first ``end`` days extends the best one of an earlier day, so all divisions are covered.
    """
    days = len(orders)
    total = np.concatenate([[0], np.cumsum(orders)]).astype(float)
    score, changes, start_of = np.full(days + 1, -np.inf), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    for end in range(1, days + 1):
        starts = np.arange(0, end - shortest + 1) if end >= shortest else np.arange(end == days)
        if not len(starts):
            continue
        placed, length = total[end] - total[starts], end - starts
        fit = placed * np.log(np.where(placed > 0, placed, 1) / length)
        before = np.where(starts > 0, score[starts] - 2 * np.log(days), 0.0)
        options, steps = before + np.where(placed > 0, fit, 0.0), np.where(starts > 0, changes[starts] + 1, 0)
        # Scores that differ by rounding only are equal; then fewer changes win.
        equal = np.flatnonzero(options >= options.max() - 1e-9)
        best = equal[np.argmin(steps[equal])]
        score[end], changes[end], start_of[end] = options[best], steps[best], starts[best]
    found, end = [], days
    while start_of[end] > 0:
        end = int(start_of[end])
        found.append(end)
    return found[::-1]


def order_volume_shifts(daily: DataFrame, shortest: int = 7) -> DataFrame:
    """One row per change of level: its first day and the mean orders a day in the runs before and after it.

    A level lasts at least ``shortest`` days. A task holds one state's days, a few hundred a year however many orders
    there are.
    """

    def shifts(state: pd.DataFrame) -> pd.DataFrame:
        orders = np.zeros(int(state["days"].iloc[0]), dtype=np.int64)
        orders[state["day"]] = state["orders"]
        starts = level_starts(orders, shortest)
        means = [run.mean() for run in np.split(orders, starts)]
        return pd.DataFrame(
            {
                "customer_state": state["customer_state"].iloc[0],
                "changed_on": pd.Timestamp(state["first_day"].iloc[0]) + pd.to_timedelta(np.array(starts, dtype=np.int64), unit="D"),
                "mean_before": means[:-1],
                "mean_after": means[1:],
            }
        )

    return daily.groupBy("customer_state").applyInPandas(shifts, SHIFT)
