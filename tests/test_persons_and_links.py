"""Hand-worked results of the cohort, segment-move, link and comment reports.

All ids, comments and amounts are made up for the tests.
"""

import datetime as dt

from tests.comparing import data_dir
from tests.fixtures import edge_rows, frames, ts
from tradewind import jobs
from tradewind.operators import staging
from tradewind.plans import persons, reports


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cohorts_count_each_person_once_a_month(spark):
    stg = staging.stage_models(frames(spark, edge_rows()).get)
    got = persons.cohort_retention(stg["stg_orders"], stg["stg_customers"])
    month = lambda y, m: dt.date(y, m, 1)
    assert rows(got) == sorted(
        [
            (month(2017, 8), 0, 1, 1, 1.0),
            (month(2017, 9), 0, 1, 1, 1.0),
            (month(2018, 1), 0, 1, 1, 1.0),
            (month(2018, 1), 7, 1, 1, 1.0),
            (month(2018, 3), 0, 2, 2, 1.0),
        ],
        key=repr,
    )


def test_segment_moves(spark):
    table = lambda pairs: spark.createDataFrame(pairs, "customer_unique_id string, segment string")
    earlier = table([("a", "Active"), ("b", "Active"), ("gone", "Lost"), (None, "VIP")])
    later = table([("a", "VIP"), ("b", "Active"), ("new", "Active"), (None, "Lost")])
    got = persons.segment_transition(earlier, later)
    assert rows(got) == sorted([("Active", "VIP", 1), ("Active", "Active", 1), (None, "Active", 1)], key=repr)
    known = persons.orders_before(frames(spark, edge_rows(1))["raw_orders"], ts("2018-03-06 01:00"))
    assert sorted(r.order_id for r in known.collect()) == ["o2", "o5", "o6"]


def test_equal_snapshots_keep_every_person_in_place(spark):
    day = dt.datetime(2018, 8, 1)
    moves = jobs.segment_transition(spark, data_dir("odd"), day, day).collect()
    assert moves and all(r.from_segment == r.to_segment for r in moves)


def test_comments_count_once_per_category(spark):
    reviews = spark.createDataFrame(
        [("r1", "o1", 5, " ok\n"), ("r2", "o1", 1, "\u00a0 "), ("r3", "none", 3, None), ("r4", None, 4, "😀")],
        "review_id string, order_id string, review_score int, comment_message string",
    )
    items = spark.createDataFrame(
        [("o1", "p1"), ("o1", "p1"), ("o1", "p2"), ("o1", "p3"), (None, "p1")], "order_id string, product_id string"
    )
    products = spark.createDataFrame([("p1", "toys"), ("p2", "toys"), ("p2", "books")], "product_id string, category_name string")
    got = reports.review_text_quality(reviews, items, products)
    assert rows(got) == sorted(
        [("toys", 2, 1, 0.5, 4.0, 3.0), ("books", 2, 1, 0.5, 4.0, 3.0), (None, 4, 2, 0.5, 2.5, 3.25)], key=repr
    )


def test_jobs_need_only_the_tables_they_read(spark, scratch):
    tables = frames(spark, edge_rows())
    for name in ("raw_orders", "raw_customers"):
        tables[name].write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.conflicting_keys(spark, scratch).count() == 0
    for name in ("raw_order_items", "raw_order_payments", "raw_sellers"):
        tables[name].write.parquet(f"{scratch}/{name}.parquet")
    assert {r.model for r in jobs.build_marts(spark, scratch).collect()} >= {"mart_orders", "mart_rfm"}
