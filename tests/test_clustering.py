"""Clustering laws: planted groups are recovered and named, costs are honest."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tradewind.plans import clustering, exploration

CENTRES = {"Active Customers": (50, 100), "At-Risk Customers": (250, 100),
           "Lost Customers": (450, 100), "VIP Customers": (200, 2000)}


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(7)
    rows, truth = [], {}
    for name, (r, m) in CENTRES.items():
        for i in range(60):
            pid = f"{name[:3]}{i}"
            truth[pid] = name
            rows.append((pid, r + rng.randint(-10, 10), 1 + i % 3,
                         Decimal(m + rng.randint(-20, 20)).quantize(Decimal("0.01"))))
    rfm = spark.createDataFrame(
        rows, "customer_unique_id string, recency bigint, frequency bigint, monetary decimal(38,2)"
    )
    return rfm, truth


def test_planted_groups_get_their_names(planted):
    rfm, truth = planted
    clustered = clustering.customer_clusters(rfm, restarts=3)
    got = {r.customer_unique_id: r.segment for r in clustered.collect()}
    assert got == truth
    summary = clustering.cluster_summary(clustered).collect()
    assert sorted(r.customers for r in summary) == [60, 60, 60, 60]


def test_points_sit_in_their_nearest_cluster_and_cost_is_recomputable(planted):
    rfm, _ = planted
    points = clustering.save_points(exploration.rfm_standardize(rfm))
    fits = clustering.kmeans_sweep(points, [3, 4], restarts=2)
    xs = np.array([[r.recency_z, r.monetary_z] for r in points.collect()])
    for fit in fits:
        d = ((xs[:, None, :] - fit.centres[None, :, :]) ** 2).sum(axis=-1)
        assert abs(d.min(axis=1).sum() - fit.cost) < 1e-6 * max(1.0, fit.cost)
        assigned = [r.c for r in points.select(clustering.nearest_centre(fit.centres).alias("c")).collect()]
        assert assigned == list(d.argmin(axis=1))


def test_sweep_is_no_worse_than_mllib(spark, planted):
    rfm, _ = planted
    points = clustering.save_points(exploration.rfm_standardize(rfm))
    ours = clustering.best_fits(clustering.kmeans_sweep(points, [2, 4, 6], restarts=3))
    vectors = VectorAssembler(inputCols=list(clustering.FEATURES), outputCol="features").transform(points)
    for k in (2, 4, 6):
        mllib = min(KMeans(k=k, seed=s, maxIter=100).fit(vectors).summary.trainingCost for s in (1, 2, 3))
        assert ours[k].cost <= mllib * 1.05 + 1e-9


def test_elbow_costs_are_bounded_and_fall(planted):
    rfm, _ = planted
    std = exploration.rfm_standardize(rfm)
    costs = {r.k: r.cost for r in clustering.kmeans_elbow(std, ks=range(2, 6), restarts=2).collect()}
    n = rfm.count()
    assert sorted(costs) == [2, 3, 4, 5]
    assert all(0 <= c <= 2 * n + 1e-6 for c in costs.values())
    assert costs[4] < 0.05 * costs[2]


def test_clusters_versus_rules_keeps_one_sided_persons(spark):
    rules = spark.createDataFrame(
        [("a", "VIP Customers"), ("b", "Lost Customers"), (None, "Lost Customers")],
        "customer_unique_id string, segment string",
    )
    clusters = spark.createDataFrame(
        [("a", "VIP Customers"), ("c", "Active Customers")],
        "customer_unique_id string, segment string",
    )
    got = {(r.rule_segment, r.cluster_segment): r.persons
           for r in clustering.clusters_vs_rules(rules, clusters).collect()}
    assert got == {("VIP Customers", "VIP Customers"): 1, ("Lost Customers", None): 2,
                   (None, "Active Customers"): 1}


def test_explicit_cluster_names(spark):
    clustered = spark.createDataFrame(
        [(0, 10, 5.0), (1, 300, 5.0), (2, 20, 900.0), (9, 1, 1.0)],
        "cluster int, recency int, monetary double",
    )
    mapping = {0: "Active Customers", 1: "At-Risk Customers", 2: "VIP Customers", 3: "Lost Customers"}
    got = {r.cluster: r.segment for r in clustering.name_clusters(clustered, mapping).collect()}
    assert got == {0: "Active Customers", 1: "At-Risk Customers", 2: "VIP Customers", 9: None}


def test_small_far_group_among_many_persons_is_found(spark):
    """Eight big spenders among 120,000 persons get a cluster of their own."""
    from pyspark.sql import functions as F

    rows = spark.range(120_000).select(
        F.col("id").cast("string").alias("customer_unique_id"),
        (F.col("id") % 3 * 2 + F.pmod(F.xxhash64("id"), F.lit(100)) / 500.0).alias("recency_z"),
        F.when(F.col("id") < 8, 90.0).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100)) / 500.0).alias("monetary_z"),
    )
    points = clustering.save_points(rows)
    best = clustering.best_fits(clustering.kmeans_sweep(points, [4], restarts=3))[4]
    assert best.converged and best.centres[:, 1].max() == pytest.approx(90)
    vectors = VectorAssembler(inputCols=list(clustering.FEATURES), outputCol="features").transform(points)
    mllib = min(KMeans(k=4, seed=s, maxIter=100).fit(vectors).summary.trainingCost for s in (1, 2, 3))
    assert best.cost <= 1.05 * mllib


def test_a_pass_over_many_fits_counts_every_point_once(spark):
    """Also points equally near to two centres, which the first gets; the distances are exact."""
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 1e6), (3.0, 4.0), (3.0, 4.0)], "recency_z double, monetary_z double")
    centres = np.array([[[-1.0, 0.0], [1.0, 0.0], [9.0, 9.0]], [[3.0, 4.0], [0.0, 1e6], [0.0, 0.0]]])
    sums = clustering._pass(points, centres, np.array([[True, True, False], [True, True, True]]))
    assert sums[0].tolist() == [[2, 1 + 1 + 1e12, 0, 1e6], [2, 2 * (4 + 16), 6, 8], [0, 0, 0, 0]]
    assert sums[1].tolist() == [[2, 0, 6, 8], [1, 0, 0, 1e6], [1, 0, 0, 0]]
