"""Exploratory RFM and its profiles: the analyst's view of customers, before clustering.

This RFM differs from the warehouse model on purpose and is kept separate: it reads raw rows,
keeps only paid delivered orders, counts recency in whole elapsed days and sums every payment
row. Statistics are global aggregates: each pass keeps a bounded buffer per task (a count, a
sum, a quantile sketch, or a value-to-count map for exact percentiles) and merges them, so no
pass gathers the persons themselves anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.expressions import add_days, elapsed_days
from tradewind.operators.quantiles import exact_percentiles
from tradewind.operators.rollups import decimal_mean

MEASURES = ("recency", "frequency", "monetary")
HISTOGRAM_BINS = {"recency": 50, "frequency": 30, "monetary": 50}
APPROX_PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def rfm_exploratory(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_payments: DataFrame,
) -> DataFrame:
    """Per person over paid delivered raw orders: elapsed-day recency, order rows, payments.

    The anchor is the latest delivered purchase plus one day, taken before unpaid orders are
    dropped. Each order's value is the plain sum of its raw payment rows (repeats add, an
    all-null sum is 0.00). Orders without payment rows and rows without a person are dropped;
    both steps are inner joins here, which Spark can plan as shuffle or broadcast joins.
    """
    delivered = raw_orders.where(F.col("order_status") == F.lit("delivered")).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    anchor = add_days(delivered.agg(F.max("order_purchase_timestamp")).scalar(), 1)
    paid = (
        raw_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(28,2)")).alias("order_value")
        )
    )
    persons = raw_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    )
    rows = delivered.join(persons, "customer_id").join(paid, "order_id")
    per_person = rows.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_order"),
        F.count("order_id").alias("frequency"),
        F.sum("order_value").alias("monetary"),
    )
    return per_person.select(
        "customer_unique_id",
        elapsed_days("last_order", anchor).alias("recency"),
        "frequency",
        F.col("monetary").cast("decimal(38,2)").alias("monetary"),
    )


def one_time_buyer_share(rfm: DataFrame) -> DataFrame:
    """Persons, persons with exactly one order, and their share."""
    return rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("frequency") == 1).alias("one_time"),
    ).select(
        "customers",
        "one_time",
        F.try_divide(F.col("one_time").cast("double"), F.col("customers")).alias("share"),
    )


def _as_double(measure: str) -> Column:
    return F.col(measure).cast("double")


def _stack(per_measure: dict[str, list[Column]], names: list[str]) -> list[Column]:
    """Arguments of a ``stack`` turning one wide row into a row per measure."""
    args: list[Column] = [F.lit(len(per_measure))]
    for measure, values in per_measure.items():
        args.append(F.lit(measure))
        args.extend(values)
    return args


def rfm_describe(rfm: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each RFM measure.

    Quartiles interpolate between order statistics at position p(n-1), as pandas does; they
    come from ``exact_percentiles``, which never gathers a measure's values in one task. The
    other statistics are one global aggregate. An empty input still gives three rows of nulls.
    """
    aggs = []
    for m in MEASURES:
        x = _as_double(m)
        mean = decimal_mean(m) if m == "monetary" else F.avg(x)
        aggs += [
            F.count(m).alias(f"{m}_n"),
            mean.alias(f"{m}_mean"),
            F.stddev_samp(x).alias(f"{m}_std"),
            F.min(x).alias(f"{m}_min"),
            F.max(x).alias(f"{m}_max"),
        ]
    stats = ["n", "mean", "std", "min", "max"]
    per_measure = {m: [F.col(f"{m}_{s}") for s in stats] for m in MEASURES}
    moments = rfm.agg(*aggs).select(F.stack(*_stack(per_measure, stats)).alias("measure", *stats))
    quartiles = (
        exact_percentiles(_long_values(rfm), "measure", "value", [0.25, 0.5, 0.75])
        .groupBy(F.col("key").alias("measure"))
        .pivot("p", [0.25, 0.5, 0.75])
        .agg(F.first("value"))
        .toDF("measure", "q25", "q50", "q75")
    )
    return moments.join(quartiles, "measure", "left").select(
        "measure", "n", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def _long_values(rfm: DataFrame) -> DataFrame:
    """(measure, value) rows of the non-null measure values, value as double."""
    return (
        rfm.select(*[_as_double(m).alias(m) for m in MEASURES])
        .unpivot([], list(MEASURES), "measure", "value")
        .where(F.col("value").isNotNull())
    )


def rfm_histogram(rfm: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width histograms over [min, max] of each measure, empty bins included.

    A value falls in bin min(n, floor((x - lo) n / (hi - lo)) + 1); when lo = hi every value is
    in bin 1. Bounds come from one global aggregate (a row per measure, so the join that brings
    them to the values is a broadcast of a fixed size), and counts from one grouped aggregate.
    """
    bins = dict(HISTOGRAM_BINS if bins is None else bins)
    values = _long_values(rfm)
    bin_counts = F.create_map(*[x for m, n in bins.items() for x in (F.lit(m), F.lit(n))])
    bounds = (
        values.groupBy("measure")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .withColumn("n", bin_counts[F.col("measure")])
        .where(F.col("n").isNotNull())
    )
    width = F.col("hi") - F.col("lo")
    bin_of = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.col("n"), (F.floor((F.col("value") - F.col("lo")) * F.col("n") / width) + 1).cast("int"))
    )
    counts = (
        values.join(F.broadcast(bounds), "measure")
        .select("measure", bin_of.cast("int").alias("bin"))
        .groupBy("measure", "bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = bounds.select(
        "measure",
        "lo",
        "hi",
        "n",
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin"),
    )
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width / F.col("n")).alias("lower"),
        (F.col("lo") + F.col("bin") * width / F.col("n")).alias("upper"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def rfm_quantiles_approx(
    rfm: DataFrame,
    percentiles: tuple[float, ...] = APPROX_PERCENTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of each measure from mergeable quantile sketches.

    The rank error is at most n / ``accuracy``; each task keeps a sketch of bounded size.
    """
    wide = rfm.agg(
        *[
            F.percentile_approx(_as_double(m), list(percentiles), accuracy).alias(m)
            for m in MEASURES
        ]
    )
    return (
        wide.unpivot([], list(MEASURES), "measure", "values")
        .where(F.col("values").isNotNull())
        .select(
            "measure",
            F.posexplode(
                F.arrays_zip(
                    F.array(*[F.lit(float(p)) for p in percentiles]).alias("p"),
                    F.col("values").alias("value"),
                )
            ).alias("pos", "pair"),
        )
        .select("measure", F.col("pair.p").alias("p"), F.col("pair.value").alias("value"))
    )


def rfm_standardize(rfm: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Z-scores of recency and monetary with the population deviation; constants scale to 0.

    The four statistics come from one scalar subquery evaluated once and shared by every row.
    Columns named in ``keep`` stay beside the scores.
    """
    stats = rfm.agg(
        F.struct(
            F.avg(_as_double("recency")).alias("r_mean"),
            F.stddev_pop(_as_double("recency")).alias("r_sd"),
            F.avg(_as_double("monetary")).alias("m_mean"),
            F.stddev_pop(_as_double("monetary")).alias("m_sd"),
        )
    ).scalar()

    def z(measure: str, mean: str, sd: str) -> Column:
        centred = _as_double(measure) - stats[mean]
        return F.when(stats[sd] == 0, F.when(centred.isNotNull(), F.lit(0.0))).otherwise(
            centred / stats[sd]
        )

    return rfm.select(
        "customer_unique_id",
        *keep,
        z("recency", "r_mean", "r_sd").alias("recency_z"),
        z("monetary", "m_mean", "m_sd").alias("monetary_z"),
    )


def segment_scatter(segments: DataFrame, fraction: float = 1.0) -> DataFrame:
    """Segment, recency and monetary per person, for a scatter chart.

    With ``fraction`` below 1 each person is kept by a hash of its id alone, so the same
    persons are kept on every run and about that fraction of them.
    """
    points = segments
    if fraction < 1.0:
        buckets = 1_000_000
        keep = F.pmod(F.xxhash64("customer_unique_id"), F.lit(buckets)) < F.lit(
            int(round(fraction * buckets))
        )
        points = segments.where(keep)
    return points.select("segment", "recency", "monetary")
