"""Mix sources to target token shares by entropy balancing.

Each source gets a token target. Among all ways to reach the targets, entropy balancing picks the
document rates closest (in relative entropy) to taking every document once: exponentially tilted
rates ``min(cap, exp(tilt * size))`` with one tilt per source, the root of a convex dual. Newton
steps find all tilts together; each step is one grouped sum over the (source, size) counts, which
Spark computes once from all documents. Rates become whole copies by a seeded draw per document, whose
threshold is then set per source just below the target; the few documents that best fit the rest gain a copy too.

The driver holds one row per source, never one per document. Defined results for odd input: a null
source is a source of its own and comes last; null or empty texts have size 0 and are taken once; rows
that repeat one id get the same number of copies; an empty table gives an empty mix; further columns
are kept whatever their names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import count_words, stored, with_small_side

BINS = 1024
FILLS = 6


@dataclass
class Source:
    """A source's tokens and target, and the state of its fit."""

    name: str | None
    size: int
    mean: float
    target: float = 0.0
    tilt: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    threshold: float = 0.0
    # Ids of a few more documents that gain a copy, to fill what is left of the target.
    extra: list = field(default_factory=list)


def share_targets(sizes: list[int], weights: tuple[int, ...], budget: float, cap: float) -> list[float]:
    """Split ``budget * sum(sizes)`` by repeating ``weights``; no target exceeds ``cap`` times its size.

    What capped sources leave is shared again by weight among the others until none is above.
    """
    shares = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, left, open_ = [0.0] * len(sizes), budget * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(shares[i] for i in open_)
        full = {i for i in open_ if left * shares[i] / total >= cap * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * shares[i] / total
            break
        for i in full:
            targets[i] = cap * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _rate(size: Column, tilt: Column, mean: Column, cap: float) -> Column:
    return F.when(size == 0, F.lit(1.0)).otherwise(F.least(F.lit(cap), F.exp(tilt * size / mean)))


def _fit_tilts(sources: list[Source], counts: DataFrame, cap: float, tolerance: float, steps: int) -> None:
    """Newton's method on the dual of every source at once, kept inside a shrinking bracket."""
    spark = counts.sparkSession
    waiting = {}
    for i, s in enumerate(sources):
        if s.target >= cap * s.size:
            s.tilt = math.inf
        else:
            waiting[i] = s
    for _ in range(steps):
        if not waiting:
            return
        tilts = spark.createDataFrame([(i, s.tilt, s.mean) for i, s in waiting.items()], "sid int, tilt double, mean double")
        rate = _rate(F.col("size"), F.col("tilt"), F.col("mean"), cap)
        tokens = F.col("n") * F.col("size") * rate
        slope = F.when(rate < cap, tokens * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = counts.where("size > 0").join(with_small_side(tilts, len(waiting)), "sid").groupBy("sid").agg(F.sum(tokens), F.sum(slope))
        for i, taken, gradient in sums.collect():
            s, gap = waiting[i], taken - waiting[i].target
            if abs(gap) <= tolerance * s.target:
                del waiting[i]
                continue
            s.low, s.high = (s.low, s.tilt) if gap > 0 else (s.tilt, s.high)
            step = s.tilt - gap / gradient if gradient > 0 else math.nan
            if not s.low < step < s.high:
                inside = (s.low + s.high) / 2
                step = inside if math.isfinite(inside) else s.tilt - math.copysign(1 + abs(s.tilt), gap)
            # Rounded, as sums over partitions differ in their last bits from run to run.
            s.tilt = round(step, 10)


def _with_rates(docs: DataFrame, sources: list[Source], id_col: str, cap: float, seed: int) -> DataFrame:
    """Add the fit of its source, the rate, and where on the threshold's scale a row gains a copy."""
    table = docs.sparkSession.createDataFrame(
        [(i, s.name, s.size, s.mean, s.target, s.tilt, s.threshold, s.extra) for i, s in enumerate(sources)],
        "sid int, name string, source_size long, mean double, target double, tilt double, threshold double, "
        f"extra array<{docs.schema[id_col].dataType.simpleString()}>",
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / float(1 << 52)
    return (
        docs.join(with_small_side(table, len(sources)), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rate", _rate(F.col("size"), F.col("tilt"), F.col("mean"), cap))
        .withColumn("at", F.when(F.col("rate") > F.floor("rate"), draw - (F.col("rate") - F.floor("rate"))))
    )


def _fit_thresholds(sources: list[Source], rated: DataFrame, rounds: int) -> None:
    """Per source, the threshold in [-1, 1] below which rows gain a copy, by narrowing histograms.

    Every round counts the tokens of 1024 slices of the current interval and keeps the slice in which
    the target is met, so three rounds tell apart a billion documents.
    """
    spark = rated.sparkSession
    floors = rated.groupBy("sid").agg(F.sum(F.floor("rate") * F.col("size"))).collect()
    state = {i: (-1.0, 2.0, sources[i].target - base, 0) for i, base in floors}
    for _ in range(rounds):
        intervals = [(i, *x[:3]) for i, x in state.items()]
        table = spark.createDataFrame(intervals, "sid int, start double, width double, missing double")
        slices = (
            rated.where("at is not null").select("sid", "at", "size").join(with_small_side(table.where("width > 0"), len(intervals)), "sid")
            .withColumn("bin", F.floor((F.col("at") - F.col("start")) / F.col("width") * BINS))
            .where(f"bin >= 0 and bin < {BINS}")
            .groupBy("sid", "bin", "missing").agg(F.sum("size").alias("size"))
        )
        up_to = F.sum("size").over(Window.partitionBy("sid").orderBy("bin"))
        # The first slice that doesn't fit whole is looked at closer; all before it are taken.
        first = slices.withColumn("up_to", up_to).where("up_to > missing").groupBy("sid").agg(
            F.min("bin"), F.min(F.col("up_to") - F.col("size")), F.min_by("size", "bin")
        )
        narrowed = {i: (start + width, 0.0, 0.0, 0) for i, (start, width, _, _) in state.items()}
        for i, k, taken, size in first.collect():
            start, width, missing, _ = state[i]
            narrowed[i] = (start + k * width / BINS, width / BINS, missing - taken, size)
        state = narrowed
    for i, (start, _, _, _) in state.items():
        sources[i].threshold = start
    _fill_gaps(sources, rated, {i: missing for i, (_, _, missing, _) in state.items()})


def _fill_gaps(sources: list[Source], rated: DataFrame, missing: dict[int, float]) -> None:
    """Give a copy more to the document whose size is nearest to what each source still lacks, a few times over."""
    kind = rated.schema["id"].dataType.simpleString()
    for _ in range(FILLS):
        gaps = [(i, sources[i].threshold, gap, sources[i].extra) for i, gap in missing.items() if gap >= 1]
        if not gaps:
            return
        table = rated.sparkSession.createDataFrame(gaps, f"sid int, above double, missing double, taken array<{kind}>")
        fitting = (
            rated.select("sid", "id", "at", "size").join(with_small_side(table, len(gaps)), "sid")
            .where("at >= above and size > 0 and size < 2 * missing and not array_contains(taken, id)")
        )
        missing = {}
        nearest = fitting.groupBy("sid").agg(F.min(F.struct(F.abs(F.col("size") - F.col("missing")), "id", "size")))
        for i, (_, chosen, size) in nearest.collect():
            sources[i].extra.append(chosen)
            missing[i] = next(gap for sid, _, gap, _ in gaps if sid == i) - size


def mix_documents(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    budget: float = 1.5,
    cap: float = 2.0,
    id_col: str = "doc_id",
    seed: int = 29,
    tolerance: float = 1e-6,
    steps: int = 60,
) -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), ``size``, ``source_size``, ``target``, ``rate``, ``copies``.

    ``docs`` has ``text`` and ``source``. Sources in code-point order get the repeating ``weights`` and
    share ``budget`` times all tokens. Runs over equal tables agree.
    """
    sized = docs.select(F.col(id_col).alias("id"), "source", count_words(F.col("text")).alias("size"))
    narrow = stored(sized, "mix-sizes")
    totals = narrow.groupBy("source").agg(F.sum("size"), F.avg("size")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sources = [Source(name, size, max(mean, 1.0)) for name, size, mean in totals]
    for source, target in zip(sources, share_targets([s.size for s in sources], weights, budget, cap), strict=True):
        source.target = target
    index = docs.sparkSession.createDataFrame([(i, s.name) for i, s in enumerate(sources)], "sid int, name string")
    counts = narrow.groupBy("source", "size").agg(F.count("*").alias("n"))
    counts = counts.join(with_small_side(index, len(sources)), F.col("source").eqNullSafe(F.col("name"))).select("sid", "size", "n")
    _fit_tilts(sources, stored(counts, "mix-counts"), cap, tolerance, steps)
    _fit_thresholds(sources, _with_rates(narrow, sources, "id", cap, seed), rounds=3)

    everything = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(everything.alias("row"), F.col(id_col).alias("id"), "source", count_words(F.col("text")).alias("size"))
    gains = F.coalesce((F.col("at") < F.col("threshold")) | F.array_contains("extra", F.col("id")), F.lit(False)).cast("int")
    return _with_rates(rows, sources, "id", cap, seed).select(
        "row", "size", "source_size", "target", "rate", (F.floor("rate") + gains).cast("int").alias("copies")
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed collection itself: every document as often as the mix takes it."""
    mixed = mix_documents(docs, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, those of its source, the source's target and the words the mix takes."""
    return mix_documents(docs.select("doc_id", "source", "text")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies", "rate"
    )
