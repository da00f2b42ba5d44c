"""The clustering jobs on real tables obey their laws."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import data_dir
from tradewind import jobs
from tradewind.plans import clustering


@pytest.fixture(scope="module")
def clustered(spark):
    return jobs.customer_clusters(spark, data_dir("sf0.001")).cache()


def test_every_person_once_with_a_named_cluster(spark, clustered):
    rfm = jobs.rfm_exploratory(spark, data_dir("sf0.001"))
    rows = clustered.collect()
    assert len(rows) == rfm.count() == len({r.customer_unique_id for r in rows})
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    names = {r.cluster: r.segment for r in rows}
    assert sorted(names.values()) == sorted(
        ["VIP Customers", "Active Customers", "At-Risk Customers", "Lost Customers"]
    )
    means = {
        r.segment: (r.recency, r.monetary)
        for r in clustered.groupBy("segment")
        .agg(F.avg("recency").alias("recency"), F.avg("monetary").alias("monetary"))
        .collect()
    }
    vip = means.pop("VIP Customers")
    assert all(vip[1] > m for _, m in means.values())
    ordered = sorted(means, key=lambda s: means[s][0])
    assert ordered == ["Active Customers", "At-Risk Customers", "Lost Customers"]


def test_summary_matches_the_assignment(clustered):
    summary = {r.cluster: r for r in clustering.cluster_summary(clustered).collect()}
    for cluster, row in summary.items():
        members = [r for r in clustered.collect() if r.cluster == cluster]
        assert row.customers == len(members)
        assert abs(row.recency - sum(m.recency for m in members) / len(members)) <= 0.05 + 1e-9


def test_cross_tab_counts_everyone(spark, clustered):
    rules = jobs.mart_customer_segments(spark, data_dir("sf0.001"))
    table = clustering.clusters_vs_rules(rules, clustered).collect()
    rule_ids = {r.customer_unique_id for r in rules.collect()}
    cluster_ids = {r.customer_unique_id for r in clustered.collect()}
    null_rule = sum(1 for r in rules.collect() if r.customer_unique_id is None)
    either = len((rule_ids - {None}) | cluster_ids) + null_rule
    assert sum(r.persons for r in table) == either
