"""Changes in the daily number of orders, on made-up orders and against every possible division."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from tests.fixtures import ts
from tradewind.plans import volume


def _score(orders, starts):
    runs = np.split(np.array(orders), starts)
    fit = sum(r.sum() * math.log(r.sum() / len(r)) for r in runs if r.sum())
    return fit - 2 * math.log(len(orders)) * len(starts)


def test_division_is_the_best_of_all():
    rng = random.Random(3)
    for shortest, days in [(1, 9), (2, 12), (3, 15), (7, 5), (7, 14), (1, 1)]:
        for _ in range(15):
            level = [rng.choice([0, 2, 30]) for _ in range(3)]
            orders = [max(0, level[3 * d // days] + rng.randint(-1, 1)) for d in range(days)]
            options = [()]
            for changes in range(1, days // shortest):
                for starts in itertools.combinations(range(1, days), changes):
                    if all(b - a >= shortest for a, b in itertools.pairwise((0, *starts, days))):
                        options.append(starts)
            best = max(_score(orders, list(o)) for o in options)
            found = volume.level_starts(np.array(orders), shortest)
            assert tuple(found) in options
            assert math.isclose(_score(orders, found), best, abs_tol=1e-6)
            assert len(found) == min(len(o) for o in options if _score(orders, list(o)) >= best - 1e-9)


def test_shift_of_one_state(spark):
    first = ts("2018-01-01 12:00")
    rows = []
    for day in range(30):
        # SP goes from one order a day to ten on 21 January; RJ keeps one order a day.
        rows += [(f"sp-{day}-{i}", "sp", first + dt.timedelta(days=day)) for i in range(10 if day >= 20 else 1)]
        rows.append((f"rj-{day}", "rj", first + dt.timedelta(days=day)))
    # Repeats, and orders without an id, a time, a customer or a state, count nowhere.
    odd = [(None, "rj", first), ("x", "rj", None), ("y", None, first), ("z", "nowhere", first), ("w", "blank", first)]
    orders = spark.createDataFrame(rows + rows[:40] * 5 + odd * 50, "order_id string, customer_id string, ordered_at timestamp_ntz")
    customers = spark.createDataFrame([("sp", "SP"), ("sp", "SP"), ("rj", "RJ"), ("blank", None)], "customer_id string, state string")
    got = volume.order_volume_shifts(volume.daily_orders(orders, customers)).collect()
    assert [tuple(r) for r in got] == [("SP", dt.date(2018, 1, 21), 1.0, 10.0)]
    assert volume.order_volume_shifts(volume.daily_orders(orders.limit(0), customers)).count() == 0
