"""Exact interpolated percentiles without gathering a column's values in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer. Here:

1. One global pass builds a mergeable quantile sketch per key (bounded size per task) and
   counts the values; the sketch gives, for each wanted probability p, the values at p - d and
   p + d for a ladder of margins d. Knowing the count n, the narrowest margin whose d n exceeds
   the sketch's rank error n / accuracy by three ranks brackets the wanted order statistics.
2. A second pass classifies every value as below, inside or above its bracket and counts
   them, grouping inside values by value. Partial aggregation collapses the 'below' and
   'above' classes on the map side, so only about 2 d n distinct values per key and
   probability reach the final step (6 n / accuracy once n is large).
3. A running count over that small set finds the values at ranks floor(p(n-1)) and the next,
   and interpolates linearly between them, as pandas and DuckDB do.

If a bracket ever missed its ranks the job fails loudly instead of returning a wrong value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    values: DataFrame,
    key: str,
    value: str,
    probabilities: list[float],
    accuracy: int = 20000,
) -> DataFrame:
    """Rows (key, p, value, n) with the interpolated p-quantile of each key's non-null values.

    ``values`` is a long table of (key, value) rows with a numeric value. Keys without values
    have no rows.
    """
    x = F.col(value).cast("double")
    data = values.select(F.col(key).alias("key"), x.alias("x")).where(F.col("x").isNotNull())
    ladder = [3.0 / accuracy, 1e-3, 1e-2, 1e-1, 1.0]
    lows = [max(0.0, p - d) for p in probabilities for d in ladder]
    highs = [min(1.0, p + d) for p in probabilities for d in ladder]
    sketch = data.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", lows, accuracy).alias("lo_values"),
        F.percentile_approx("x", highs, accuracy).alias("hi_values"),
    )
    n = F.col("n")
    step = F.lit(len(ladder) - 1)
    for j in reversed(range(len(ladder) - 1)):
        step = F.when(F.lit(ladder[j]) * n >= n / F.lit(accuracy) + 3, F.lit(j)).otherwise(step)
    brackets = sketch.select(
        "key",
        "n",
        step.alias("step"),
        F.posexplode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("i", "p"),
        "lo_values",
        "hi_values",
    ).select(
        "key",
        "n",
        "p",
        F.col("lo_values")[F.col("i") * len(ladder) + F.col("step")].alias("lo"),
        F.col("hi_values")[F.col("i") * len(ladder) + F.col("step")].alias("hi"),
    )
    # At most (keys x probabilities) rows: a broadcast of proven size.
    region = F.when(F.col("x") < F.col("lo"), 0).when(F.col("x") > F.col("hi"), 2).otherwise(1)
    counted = (
        data.join(F.broadcast(brackets), "key")
        .select(
            "key",
            "p",
            "n",
            region.alias("region"),
            F.when(region == 1, F.col("x")).alias("v"),
        )
        .groupBy("key", "p", "n", "region", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    order = Window.partitionBy("key", "p").orderBy("region", "v")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.col("p") * (F.col("n") - 1)
    lo_rank = F.floor(position)
    hi_rank = F.least(lo_rank + 1, F.col("n") - 1)
    ranked = counted.select(
        "key",
        "p",
        "n",
        "region",
        "v",
        (F.sum("c").over(running) - F.col("c")).alias("first_rank"),
        (F.sum("c").over(running) - 1).alias("last_rank"),
        lo_rank.alias("lo_rank"),
        hi_rank.alias("hi_rank"),
        (position - lo_rank).alias("fraction"),
    )

    def covers(rank):
        return (F.col("first_rank") <= rank) & (rank <= F.col("last_rank"))

    picked = ranked.groupBy("key", "p", "n").agg(
        F.max(F.when(covers(F.col("lo_rank")), F.struct("region", "v"))).alias("lo_pick"),
        F.max(F.when(covers(F.col("hi_rank")), F.struct("region", "v"))).alias("hi_pick"),
        F.first("fraction").alias("fraction"),
    )
    inside = (F.col("lo_pick.region") == 1) & (F.col("hi_pick.region") == 1)
    lower, upper = F.col("lo_pick.v"), F.col("hi_pick.v")
    result = F.when(
        inside, lower + (upper - lower) * F.col("fraction")
    ).otherwise(F.raise_error(F.lit("percentile bracket missed its ranks")))
    return picked.select("key", "p", result.cast("double").alias("value"), "n")
