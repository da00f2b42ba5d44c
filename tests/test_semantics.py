"""Business rules that are easy to get subtly wrong."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradewind.functions import expressions as X
from tradewind.operators import staging
from tradewind.plans import exploration, reports
from tradewind.sources.schemas import RAW_ORDER_REVIEWS


def test_score_filter_is_exact(spark):
    scores = ["1", "5", " 5", "5\n", "5.0", "0", "6", "", "2018-03-01 10:22:11", "cinco", None, "4 "]
    df = spark.createDataFrame([(s,) for s in scores], "s string")
    kept = sorted(r.s for r in df.where(X.valid_score("s")).collect())
    assert kept == ["1", "5"]


def test_review_staging_casts_only_valid_rows(spark):
    # Made-up review rows: junk scores and malformed dates.
    rows = [
        ("r1", "o1", "5", None, "ok", "2018-01-01 00:00:00", "2018-01-02 10:30:00"),
        ("r1", "o1", "5", None, "ok", "2018-01-01 00:00:00", "2018-01-02 10:30:00"),
        ("r2", "o2", "5.0", None, None, "2018-01-01 00:00:00", None),
        ("r3", "o3", "3", None, None, "2018-02-30 00:00:00", "ontem"),
        ("r4", "o4", "4", None, None, "31/12/2017", "2018-01-02"),
        ("r5", "o5", None, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, RAW_ORDER_REVIEWS)
    got = {r.review_id: r for r in staging.stg_order_reviews(raw).collect()}
    assert sorted(got) == ["r1", "r3", "r4"]
    assert got["r1"].review_score == 5
    assert got["r1"].answered_at == dt.datetime(2018, 1, 2, 10, 30)
    assert got["r3"].created_at is None and got["r3"].answered_at is None
    assert got["r4"].created_at is None and got["r4"].answered_at is None
    rejected = sorted(r.review_id for r in staging.rejected_reviews(raw).collect())
    assert rejected == ["r2", "r5"]


def test_days_two_ways(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2018, 3, 5, 23, 0), dt.datetime(2018, 3, 6, 1, 0)),
            (dt.datetime(2018, 3, 6, 1, 0), dt.datetime(2018, 3, 6, 0, 0)),
            (dt.datetime(2018, 3, 1, 0, 0), dt.datetime(2018, 3, 11, 0, 0)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(X.calendar_days("a", "b").alias("c"), X.elapsed_days("a", "b").alias("e")).collect()
    assert [(r.c, r.e) for r in got] == [(1, 0), (0, -1), (10, 10)]


def test_add_days_keeps_time_and_delay_flag_never_null(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2018, 9, 5, 15, 0), dt.datetime(2018, 9, 5, 0, 0)),
            (None, dt.datetime(2018, 9, 5, 0, 0)),
            (dt.datetime(2018, 9, 5, 0, 0), dt.datetime(2018, 9, 5, 0, 0)),
        ],
        "a timestamp_ntz, p timestamp_ntz",
    )
    got = df.select(X.delay_flag("a", "p").alias("d"), X.add_days("p", 1).alias("n")).collect()
    assert [r.d for r in got] == [True, False, False]
    assert got[0].n == dt.datetime(2018, 9, 6, 0, 0)


def test_segment_rules(spark):
    rows = [
        (None, Decimal("600.00")),
        (10, None),
        (400, Decimal("500.00")),
        (180, Decimal("499.99")),
        (181, Decimal("10.00")),
        (365, None),
        (366, Decimal("1.00")),
    ]
    df = spark.createDataFrame(rows, "recency int, monetary decimal(38,2)")
    got = [r.s for r in df.select(X.segment_by_rules("recency", "monetary").alias("s")).collect()]
    assert got == [
        "Lost Customers",
        "Active Customers",
        "VIP Customers",
        "Active Customers",
        "At-Risk Customers",
        "At-Risk Customers",
        "Lost Customers",
    ]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1.05,)], "x double")
    assert [r.y for r in df.select(X.round_half_even("x", 1).alias("y")).collect()] == [0.2, 0.4, 1.0]


def test_map_values_missing_key_is_null(spark):
    df = spark.createDataFrame([(0,), (2,), (9,)], "c int")
    names = {0: "Active Customers", 2: "VIP Customers"}
    got = [r.n for r in df.select(X.map_values("c", names).alias("n")).collect()]
    assert got == ["Active Customers", "VIP Customers", None]


def _rfm(spark, values):
    return spark.createDataFrame(
        [(f"u{i}", r, f, None if m is None else Decimal(m)) for i, (r, f, m) in enumerate(values)],
        "customer_unique_id string, recency bigint, frequency bigint, monetary decimal(38,2)",
    )


def test_describe_interpolates_like_pandas(spark):
    rfm = _rfm(spark, [(1, 5, "1.00"), (2, 5, "2.00"), (3, 5, "3.00"), (10, 5, "10.00")])
    got = {r.measure: r for r in exploration.rfm_describe(rfm).collect()}
    r = got["recency"]
    assert (r.n, r.min, r.q25, r.q50, r.q75, r.max) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert abs(r.std - 4.0825) < 1e-4 and r.mean == 4.0
    assert got["frequency"].std == 0.0
    assert abs(got["monetary"].q75 - 4.75) < 1e-12


def test_describe_of_empty_and_single_inputs(spark):
    empty = exploration.rfm_describe(_rfm(spark, [])).collect()
    assert sorted(r.measure for r in empty) == ["frequency", "monetary", "recency"]
    assert all(r.n == 0 and r.mean is None and r.q50 is None for r in empty)
    one = {r.measure: r for r in exploration.rfm_describe(_rfm(spark, [(3, 1, "2.00")])).collect()}
    assert one["recency"].n == 1 and one["recency"].std is None and one["recency"].q25 == 3.0


def test_histogram_bins(spark):
    rfm = _rfm(spark, [(0, 1, "5.00"), (5, 1, "5.00"), (10, 1, "5.00"), (None, 1, None)])
    hist = exploration.rfm_histogram(rfm, {"recency": 2, "frequency": 3, "monetary": 2})
    got = {(r.measure, r.bin): (r.lower, r.upper, r.customers) for r in hist.collect()}
    assert got[("recency", 1)] == (0.0, 5.0, 1)
    assert got[("recency", 2)] == (5.0, 10.0, 2)
    assert [got[("frequency", b)][2] for b in (1, 2, 3)] == [4, 0, 0]
    assert got[("monetary", 1)][2] == 3 and got[("monetary", 2)][2] == 0


def test_histogram_counts_sum_to_values(spark):
    rfm = _rfm(spark, [(i * 7 % 53, 1 + i % 4, f"{i * 13 % 97}.50") for i in range(200)])
    hist = exploration.rfm_histogram(rfm)
    sums = {r.measure: r.total for r in hist.groupBy("measure").agg(F.sum("customers").alias("total")).collect()}
    assert sums == {"recency": 200, "frequency": 200, "monetary": 200}
    assert hist.count() == 130


def test_standardize_uses_population_deviation(spark):
    rfm = _rfm(spark, [(1, 1, "7.00"), (2, 1, "7.00"), (3, 1, "7.00"), (10, 1, "7.00")])
    got = {r.customer_unique_id: r for r in exploration.rfm_standardize(rfm).collect()}
    assert abs(got["u3"].recency_z - (10 - 4) / 3.5355339059327378) < 1e-9
    assert all(r.monetary_z == 0.0 for r in got.values())


def test_quantiles_approx_within_rank_error(spark):
    values = [(i, 1, f"{i}.00") for i in range(1, 1001)]
    got = {(r.measure, r.p): r.value for r in exploration.rfm_quantiles_approx(_rfm(spark, values)).collect()}
    for p in (0.01, 0.25, 0.5, 0.75, 0.99):
        exact = -(-p * 1000 // 1)
        assert abs(got[("recency", p)] - exact) <= 10


def test_one_time_share_of_nothing_is_null(spark):
    row = exploration.one_time_buyer_share(_rfm(spark, [])).collect()[0]
    assert (row.customers, row.one_time, row.share) == (0, 0, None)


def test_scatter_thinning_is_stable(spark):
    seg = spark.createDataFrame(
        [(f"u{i}", i % 400, Decimal("1.00"), "Lost Customers") for i in range(2000)],
        "customer_unique_id string, recency int, monetary decimal(38,2), segment string",
    )
    full = exploration.segment_scatter(seg)
    assert full.count() == 2000
    a = exploration.segment_scatter(seg, 0.25).collect()
    b = exploration.segment_scatter(seg.repartition(7), 0.25).collect()
    assert sorted(a) == sorted(b) and 350 < len(a) < 650


def test_top_sellers_keep_ties(spark):
    # Made-up sellers: three tie for the last places.
    rows = [(f"o{i}", 1, "p", f"s{i}", None, Decimal(100 - i), Decimal("0")) for i in range(9)]
    rows += [("x1", 1, "p", "t1", None, Decimal("50"), Decimal("0")),
             ("x2", 1, "p", "t2", None, Decimal("50"), Decimal("0")),
             ("x3", 1, "p", "t3", None, Decimal("50"), Decimal("0")),
             ("x4", 1, "p", "t4", None, Decimal("10"), Decimal("0")),
             ("x5", 1, "p", "t5", None, None, Decimal("0"))]
    items = spark.createDataFrame(
        rows,
        "order_id string, order_item_id int, product_id string, seller_id string,"
        " shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)",
    )
    got = {r.seller_id: r.rank for r in reports.top_sellers_by_revenue(items).collect()}
    assert len(got) == 12
    assert got["s0"] == 1 and got["s8"] == 9 and got["t1"] == got["t2"] == got["t3"] == 10


def test_distinct_persons_estimate_is_close(spark):
    from tests.comparing import data_dir
    from tradewind import jobs

    folder = data_dir("sf0.01")
    approx = {r.state: r.persons for r in jobs.distinct_persons_approx(spark, folder).collect()}
    exact = {
        r.state: r.n
        for r in jobs.stg_customers(spark, folder)
        .groupBy("state")
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_job_within_one_percent_rank(spark):
    import numpy as np

    from tests.comparing import data_dir
    from tradewind import jobs

    folder = data_dir("sf0.01")
    rfm = jobs.rfm_exploratory(spark, folder).collect()
    got = jobs.rfm_quantiles_approx(spark, folder).collect()
    for r in got:
        xs = np.sort([float(getattr(p, r.measure)) for p in rfm if getattr(p, r.measure) is not None])
        n = len(xs)
        target = int(np.ceil(r.p * n))
        ranks = [i + 1 for i, v in enumerate(xs) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
