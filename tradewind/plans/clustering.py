"""K-Means customer clusters on standardized recency and monetary value.

Choosing k needs many fits (nine values of k, ten seeded starts each). Fitting them one after
another would make every Lloyd iteration of every fit its own pass over the persons. Instead all
fits advance together: each iteration is one distributed pass in which every task assigns its
points to the nearest centre of every fit (vectorized with NumPy on Arrow batches) and emits
per-(fit, cluster) sums, which a grouped aggregate merges. So a sweep costs about as many passes
as its slowest fit has iterations, whatever the number of fits. Only the centres (fits x k x 2
numbers) travel between the driver and the tasks.

Starting centres come from greedy k-means++ seeding on candidates drawn from all points, one
random stream per seed. The points are written once to the checkpoint folder and every pass
reads that table, so a lost executor costs a re-read, not a recomputation of the RFM joins.

Cluster ids are arbitrary, so clusters are named by their members: the highest mean monetary
value is 'VIP Customers', the rest by rising mean recency 'Active', 'At-Risk' and 'Lost'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.expressions import (
    ACTIVE,
    AT_RISK,
    LOST,
    VIP,
    map_values,
    round_half_even,
)
from tradewind.operators.rollups import decimal_mean
from tradewind.sources.tables import write_shared

FEATURES = ("recency_z", "monetary_z")
RECENCY_ORDER_NAMES = (ACTIVE, AT_RISK, LOST)
# Seeding draws about this many candidate centres in each of its rounds.
SEED_DRAWS, SEED_ROUNDS = 200, 5
# Points are compared with a fit's centres in pieces of so many distances, which fit the processor's cache.
NUMBERS_AT_ONCE = 1 << 17


@dataclass
class Fit:
    k: int
    seed: int
    centres: np.ndarray
    cost: float
    iterations: int
    converged: bool


def complete_points(standardized: DataFrame) -> DataFrame:
    """Persons with both features."""
    return standardized.where(F.col("recency_z").isNotNull() & F.col("monetary_z").isNotNull()).select(
        "customer_unique_id", *FEATURES
    )


def save_points(standardized: DataFrame) -> DataFrame:
    """Persons with both features, written once to the checkpoint folder and read back."""
    return write_shared(complete_points(standardized), "kmeans-points")


def _kmeans_pp(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Greedy k-means++ seeding on weighted points.

    Each next centre is the best, by total squared distance, of 2 + ln(k) candidates drawn
    with probability proportional to weight times squared distance to the nearest chosen centre.
    """
    trials = 2 + int(np.log(k))
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    nearest = weights * ((points - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = nearest.sum()
        if total > 0:
            candidates = rng.choice(len(points), size=trials, p=nearest / total)
        else:
            candidates = rng.integers(len(points), size=trials)
        options = [np.minimum(nearest, weights * ((points - points[c]) ** 2).sum(axis=1)) for c in candidates]
        best = int(np.argmin([o.sum() for o in options]))
        centres.append(points[candidates[best]])
        nearest = options[best]
    return np.array(centres, dtype=float)


def _seed_candidates(points: DataFrame, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidate centres drawn from all points, and how many points are nearest to each.

    Every round draws each point with probability proportional to its squared distance from the
    candidates so far, so a small far-off group is found however many points there are. The
    draw is a seeded hash of the person id: the same persons give the same candidates. Only
    candidates reach the driver, about ``SEED_DRAWS`` a round.
    """
    first = points.orderBy(F.xxhash64("customer_unique_id", F.lit(seed)), "customer_unique_id").select(*FEATURES).limit(1)
    found = np.array([[*r] for r in first.collect()], dtype=float).reshape(-1, len(FEATURES))
    if not len(found):
        return found, np.zeros(0)

    def nearest(candidates: np.ndarray) -> np.ndarray:
        return _pass(points, candidates[None], np.ones((1, len(candidates)), dtype=bool))[0]

    for i in range(SEED_ROUNDS):
        cost = nearest(found)[:, 1].sum()
        if not cost > 0:
            break
        draw = F.pmod(F.xxhash64("customer_unique_id", F.lit(seed + 1 + i)), F.lit(1 << 40)) / float(1 << 40)

        def chosen(batches, centres=found, cost=cost):
            for pdf in batches:
                x = pdf[list(FEATURES)].to_numpy(dtype=float)
                least = np.full(len(x), np.inf)
                for centre in centres:
                    np.minimum(least, ((x - centre) ** 2).sum(axis=1), out=least)
                yield pdf.loc[pdf["draw"].to_numpy() * cost < SEED_DRAWS * least, list(FEATURES)]

        drawn = points.select(*FEATURES, draw.alias("draw")).mapInPandas(chosen, ", ".join(f"{c} double" for c in FEATURES))
        found = np.unique(np.vstack([found, *([[*r]] for r in drawn.distinct().collect())]), axis=0)
    return found, nearest(found)[:, 0]


def _pass(points: DataFrame, centres: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """One distributed assignment pass.

    Returns an array (fits, kmax, 2 + dims) of per-cluster point count, squared distance and
    coordinate sums, for the given centres (fits, kmax, dims) with ``valid`` (fits, kmax).
    """
    fits, kmax, dims = centres.shape

    # |x - c|^2 is least where |c|^2 - 2xc is, which is one small matrix product per fit.
    products = [np.column_stack([-2 * c[v], (c[v] ** 2).sum(axis=1)]) for c, v in zip(centres, valid, strict=True)]
    piece = max(1, NUMBERS_AT_ONCE // kmax)

    def partials(batches):
        acc = np.zeros((fits, kmax, 2 + dims))
        for pdf in batches:
            for start in range(0, len(pdf), piece):
                x = pdf[list(FEATURES)].iloc[start : start + piece].to_numpy(dtype=float).T
                with_one = np.vstack([x, np.ones(x.shape[1])])
                for fit, product in enumerate(products):
                    scores = product @ with_one
                    nearest = scores == scores.min(axis=0)
                    if np.count_nonzero(nearest) > x.shape[1]:
                        # Of equally near centres the first counts.
                        nearest &= np.cumsum(nearest, axis=0) == 1
                    nearest = nearest.astype(float)
                    distance = ((x - centres[fit, valid[fit]].T @ nearest) ** 2).sum(axis=0)
                    acc[fit, valid[fit]] += nearest @ np.vstack([with_one[-1], distance, x]).T
        fit_ids, cluster_ids = np.meshgrid(np.arange(fits), np.arange(kmax), indexing="ij")
        yield pd.DataFrame(
            {
                "fit": fit_ids.ravel().astype("int32"),
                "cluster": cluster_ids.ravel().astype("int32"),
                "n": acc[..., 0].ravel(),
                "cost": acc[..., 1].ravel(),
                **{f"s{j}": acc[..., 2 + j].ravel() for j in range(dims)},
            }
        )

    sums = [f"s{j}" for j in range(dims)]
    schema = "fit int, cluster int, n double, cost double, " + ", ".join(f"{s} double" for s in sums)
    merged = (
        points.select(*FEATURES)
        .mapInPandas(partials, schema)
        .groupBy("fit", "cluster")
        .agg(*[F.sum(c).alias(c) for c in ["n", "cost", *sums]])
        .collect()
    )
    out = np.zeros((fits, kmax, 2 + dims))
    for r in merged:
        out[r["fit"], r["cluster"]] = [r["n"], r["cost"], *[r[s] for s in sums]]
    return out


def kmeans_sweep(
    points: DataFrame,
    ks: list[int],
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 100,
    tol: float = 1e-4,
) -> list[Fit]:
    """Fit K-Means for every k in ``ks`` from ``restarts`` seeds (seed, seed+1, ...) at once.

    A fit stops once the squared shifts of its centres sum to at most ``tol`` times the mean
    feature variance, the usual relative tolerance; an empty cluster keeps its centre.
    ``converged`` tells whether a fit got there within ``max_iter`` passes. Each fit's cost is the sum of squared distances to its final
    centres.
    """
    candidates, weights = _seed_candidates(points, seed)
    if len(candidates) == 0:
        return []
    # Rounded, as sums over partitions differ in their last bits from run to run.
    threshold = round(tol * float(np.mean(points.agg(*[F.var_pop(c) for c in FEATURES]).first())), 12)
    configs = [(k, seed + r) for k in ks for r in range(restarts)]
    kmax = max(ks)
    centres = np.zeros((len(configs), kmax, len(FEATURES)))
    valid = np.zeros((len(configs), kmax), dtype=bool)
    for i, (k, s) in enumerate(configs):
        centres[i, :k] = _kmeans_pp(candidates, weights, k, np.random.default_rng(s))
        valid[i, :k] = True
    active = np.ones(len(configs), dtype=bool)
    iterations = np.zeros(len(configs), dtype=int)
    for _ in range(max_iter):
        # Only fits still moving take part in a pass; converged ones keep their centres.
        live = np.flatnonzero(active)
        sums = _pass(points, centres[live], valid[live])
        counts = sums[..., 0]
        moved = np.where(
            (counts > 0)[..., None] & valid[live][..., None],
            sums[..., 2:] / np.maximum(counts, 1)[..., None],
            centres[live],
        )
        shift = ((moved - centres[live]) ** 2).sum(axis=(1, 2))
        centres[live] = moved
        iterations[live] += 1
        active[live] = shift > threshold
        if not active.any():
            break
    final = _pass(points, centres, valid)
    return [
        Fit(k, s, centres[i, :k].copy(), float(final[i, :k, 1].sum()), int(iterations[i]), not active[i])
        for i, (k, s) in enumerate(configs)
    ]


def best_fits(fits: list[Fit]) -> dict[int, Fit]:
    """The cheapest fit for each k."""
    best: dict[int, Fit] = {}
    for fit in fits:
        if fit.k not in best or fit.cost < best[fit.k].cost:
            best[fit.k] = fit
    return best


def kmeans_elbow(
    standardized: DataFrame,
    ks: range = range(2, 11),
    restarts: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Within-cluster sum of squared distances of the best fit for each k."""
    spark = standardized.sparkSession
    best = best_fits(kmeans_sweep(save_points(standardized), list(ks), restarts, seed))
    rows = [(k, best[k].cost) for k in ks if k in best]
    return spark.createDataFrame(rows, "k int, cost double")


def nearest_centre(centres: np.ndarray) -> Column:
    """Index of the nearest centre as a JVM expression (ties go to the lower index)."""
    distances = [
        sum((F.col(f) - F.lit(float(c[j]))) ** 2 for j, f in enumerate(FEATURES))
        for c in centres
    ]
    as_array = F.array(*distances)
    return (F.array_position(as_array, F.array_min(as_array)) - 1).cast("int")


def name_clusters(clustered: DataFrame, mapping: dict[int, str] | None = None) -> DataFrame:
    """Map cluster id to segment name from the members' mean recency and monetary value.

    The ranking windows see one row per cluster, a set of size k. With an explicit
    ``mapping`` (cluster id -> name, for ids known from a fixed earlier fit) the names are
    looked up instead; an id missing from it gets no name.
    """
    if mapping is not None:
        ids = clustered.where(F.col("cluster").isNotNull()).select("cluster").distinct()
        return ids.select("cluster", map_values("cluster", mapping).alias("segment"))
    centres = clustered.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        decimal_mean("monetary").alias("mean_monetary"),
    )
    by_monetary = Window.orderBy(F.col("mean_monetary").desc_nulls_last(), F.col("cluster"))
    ranked = centres.withColumn("is_vip", F.row_number().over(by_monetary) == 1)
    by_recency = Window.partitionBy("is_vip").orderBy(
        F.col("mean_recency").asc_nulls_last(), F.col("cluster")
    )
    names = F.array(*[F.lit(n) for n in RECENCY_ORDER_NAMES])
    position = F.row_number().over(by_recency)
    return ranked.select(
        "cluster",
        F.when(F.col("is_vip"), F.lit(VIP))
        .otherwise(F.coalesce(F.get(names, position - 1), F.lit(LOST)))
        .alias("segment"),
    )


def customer_clusters(rfm: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Every exploratory-RFM person with its nearest cluster (0..k-1) and a segment name.

    The persons are written once with their measures and scores. The fits read the scores from that table, and the
    cluster is then one more expression over its rows. Persons without a score have no cluster.
    """
    from tradewind.plans.exploration import rfm_standardize

    measures = ("recency", "frequency", "monetary")
    persons = write_shared(rfm_standardize(write_shared(rfm, "kmeans-rfm"), keep=measures), "kmeans-persons")
    fit = best_fits(kmeans_sweep(complete_points(persons), [k], restarts, seed)).get(k)
    cluster = F.lit(None).cast("int") if fit is None else nearest_centre(fit.centres)
    clustered = persons.select("customer_unique_id", *measures, cluster.alias("cluster"))
    return clustered.join(F.broadcast(name_clusters(clustered)), "cluster", "left").select(
        "customer_unique_id", *measures, "cluster", "segment"
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary and person count per cluster, to one decimal."""
    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster", "segment")
        .agg(
            round_half_even(F.avg(F.col("recency").cast("double")), 1).alias("recency"),
            round_half_even(F.avg(F.col("frequency").cast("double")), 1).alias("frequency"),
            round_half_even(decimal_mean("monetary"), 1).alias("monetary"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def clusters_vs_rules(rule_segments: DataFrame, clustered: DataFrame) -> DataFrame:
    """Persons per (rule segment, cluster segment); persons on one side only are kept."""
    rules = rule_segments.select(
        F.col("customer_unique_id").alias("rule_person"), F.col("segment").alias("rule_segment")
    )
    clusters = clustered.select(
        F.col("customer_unique_id").alias("cluster_person"),
        F.col("segment").alias("cluster_segment"),
    )
    return (
        rules.join(clusters, F.col("rule_person") == F.col("cluster_person"), "full")
        .groupBy("rule_segment", "cluster_segment")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
