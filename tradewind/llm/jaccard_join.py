"""Exact similarity join on word n-grams, and the groups its links form.

A document is the set of its distinct n-word shingles. Two sets are linked when their Jaccard
similarity reaches a threshold. Candidates come from prefixes under one order of all shingles, rare
ones first. A rare shingle in a prefix is a signature by itself. Frequent shingles (boilerplate, large
groups of near copies) only count in combinations: each run of three neighbours in the order is one
signature, and the prefix is extended so far that two similar sets must still share a run. The number of signatures thus
stays in proportion to the size of the set.

Equal sets are one node from the start. In each signature, all members are first compared with one of
them, drawn anew for every signature, so a group of near copies grows together at a cost in proportion to its
size. Only pairs that this leaves in different groups are then compared with each other, so no link
between different groups is lost. Short bitmaps, whose distance never exceeds that of the sets, rule out most
pairs; every other pair is verified on the full sets. Thresholds from 2/3 to 1 are supported.

Defined results for odd input: a text without words has an empty set and no links; one with fewer
words than a shingle is a single shingle; repeated rows are equal sets; an empty table gives no rows;
further columns are kept or ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import stored, with_small_side

COMBINED = 3
# A shingle is frequent if it occurs in this share of a batch's texts; a batch has at least this many.
FREQUENT_SHARE, FREQUENT_LEAST = 0.0005, 4
# Every task gets the frequent shingles, so only the most frequent of them count: at most so many (8 MB).
FREQUENT_MOST = 1 << 20
# 512 parity bits of a set, as eight longs.
BITS = [f"bits{i}" for i in range(8)]
# Unlike sets differ in about 256 of the bits, hardly ever in fewer than this.
BITMAP_REACH = 192
NEAREST = 4


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles; only A-Z is lower-cased."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : len(hashes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _bitmap(shingles: np.ndarray, bits: int = 512) -> np.ndarray:
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.intp), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_bitmap(shingles: np.ndarray) -> bytes:
    """A bitmap with at least one bit for each shingle, so that long sets can be told apart too."""
    return _bitmap(shingles, max(512, 1 << len(shingles).bit_length())).tobytes()


def bitmap_distance(x: bytes, y: bytes) -> int:
    """Bits in which two full bitmaps differ, the longer one folded to the length of the other."""
    a, b = sorted((np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())


def _may_be_similar(x: str, y: str, threshold: Fraction) -> Column:
    """Whether the bitmaps and sizes of two aliased rows leave room for a link."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    most = (threshold.denominator - threshold.numerator) * (n + m)
    sizes = F.least(n, m) * threshold.denominator >= F.greatest(n, m) * threshold.numerator
    return sizes & (_distance(x, y) * (threshold.denominator + threshold.numerator) <= most)


def _distance(x: str, y: str) -> Column:
    """Bits in which two rows differ: at most the number of shingles that only one of them has."""
    return reduce(lambda a, b: a + b, [F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in BITS])


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and identity; further rows hold frequent ``shingle``s and their number ``n``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
            different = {_set_id(s): s for s in sets}
            shingles, n = np.unique(np.concatenate([*different.values(), np.empty(0, np.uint64)]), return_counts=True)
            often = n >= max(FREQUENT_LEAST, FREQUENT_SHARE * len(different))
            shingles, n = shingles[often].view(np.int64), n[often]
            bitmaps = np.array([_bitmap(s) for s in sets], np.int64).reshape(-1, len(BITS))
            columns = [batch.column("doc_id").cast(pa.int64()), *([f(s) for s in sets] for f in (len, _set_id)), *bitmaps.T]
            filled = [pa.concat_arrays([pa.array(c, pa.int64()), pa.nulls(len(n), pa.int64())]) for c in columns]
            filled[1] = pa.concat_arrays([filled[1][: len(sets)], pa.array(n, pa.int64())])
            filled.append(pa.concat_arrays([pa.nulls(len(sets), pa.int64()), pa.array(shingles)]))
            yield pa.RecordBatch.from_arrays(filled, names)

    names = ["doc_id", "n", "set_id", *BITS, "shingle"]
    return docs.select("doc_id", "text").mapInArrow(profile, ", ".join(f"{c} long" for c in names))


def _most_frequent(shingles: DataFrame) -> np.ndarray:
    """The sorted most frequent ones of ``shingle, n``, at most ``FREQUENT_MOST``; which ones changes no result."""
    counted = shingles.groupBy("shingle").agg(F.floor(F.log2(F.sum("n")) * 8).alias("level"))
    counted, least, held = stored(counted, "frequent-shingles"), None, 0
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):
        held += n
        if held > FREQUENT_MOST:
            break
        least = level
    found = counted.where(F.col("level") >= F.lit(least)).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def _size_band(n: Column, threshold: Fraction) -> Column:
    """A number that differs by at most one between sets whose sizes allow a link."""
    return F.floor(F.log(n) / (log(1 / threshold) * (1 + 1e-6) + 1e-9)).cast("long")


def signatures(shingles: np.ndarray, frequent: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Signatures of which any two sets at or above the threshold share at least one.

    A similar set lacks at most ``(1 - threshold) * n`` of a set's n shingles, so of one more rare
    shingle than that, one is shared. If only r are rare and all are lacking, each further one lacking
    breaks three runs of frequent neighbours. A shingle that only the other set has breaks two, but allows
    ``threshold`` fewer to be lacking; from 2/3 on the first case is the worst. One more run is shared.

    Long sets share single shingles by chance, and short bitmaps cannot tell them apart. They combine all
    of their shingles; those that can be similar to a shorter set make its kind of signature as well.
    """
    at = np.searchsorted(frequent, shingles)
    often = frequent[np.minimum(at, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(len(shingles), bool)
    if not _is_long(len(shingles), threshold):
        return _class_signatures(shingles, often, threshold)
    combined = _class_signatures(shingles, np.ones(len(shingles), bool), threshold)
    if _is_long(ceil(threshold * len(shingles)), threshold):
        return combined
    return np.union1d(combined, _class_signatures(shingles, often, threshold))


def _is_long(n: int, threshold: Fraction) -> bool:
    """Whether two sets of n shingles may be similar though their bitmaps differ nearly as much as any two."""
    return 2 * n * (1 - threshold) > BITMAP_REACH * (1 + threshold)


def _class_signatures(shingles: np.ndarray, often: np.ndarray, threshold: Fraction) -> np.ndarray:
    """The signatures of a set whose shingles are marked as frequent or rare."""
    rare, often = shingles[~often], shingles[often]
    errors = (1 - threshold) * len(shingles)
    singles = rare[: floor(errors) + 1]
    if len(singles) > errors:
        return singles
    runs = floor(COMBINED * (errors - len(singles))) + 1
    # The marks before the first and after the last shingle let short sets form runs too.
    edge = np.arange(1, COMBINED, dtype=np.uint64)
    padded = np.concatenate([edge, often, edge + np.uint64(COMBINED)])
    mixed = np.zeros(min(runs, len(padded) - COMBINED + 1), np.uint64)
    for i in range(COMBINED):
        mixed = (mixed ^ padded[i : i + len(mixed)]) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(31)
    return np.concatenate([singles, mixed])


def _signature_rows(docs: DataFrame, frequent: np.ndarray, words: int, threshold: Fraction) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                set_id = _set_id(shingles)
                if not len(shingles) or set_id in done:
                    continue
                done.add(set_id)
                found = signatures(shingles, shared.value, threshold).view(np.int64)
                same = lambda x: np.full(len(found), x, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, same(set_id), same(len(shingles)))], ["signature", "set_id", "n"])

    return docs.select("text").mapInArrow(rows, "signature long, set_id long, n long")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Those of the ``pairs`` (a, b) of documents whose full sets reach the threshold."""
    pairs = stored(pairs, "candidate-pairs")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-documents")
    texts = docs.select("doc_id", "text").join(with_small_side(needed, needed.count()), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words) for t in batch.column("text")]
            columns = [pa.array([len(s) for s in found], pa.int64()), pa.array([full_bitmap(s) for s in found], pa.binary())]
            columns = [batch.column("doc_id"), *columns, pa.array([s.tobytes() for s in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "bitmap", "shingles"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n", "m", "x", "y")), strict=True):
                most = (threshold.denominator - threshold.numerator) * (n + m)
                keep.append(bitmap_distance(x, y) * (threshold.denominator + threshold.numerator) <= most)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both * threshold.denominator >= threshold.numerator * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    known = stored(texts.mapInArrow(sets, "doc_id long, n long, bitmap binary, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")
    # Full sets are moved only for pairs that their much smaller bitmaps leave open.
    bitmaps, known = known.select("doc_id", "n", "bitmap"), known.select("doc_id", "shingles")
    both = pairs.join(bitmaps.toDF("a", "n", "x"), "a").join(bitmaps.toDF("b", "m", "y"), "b")
    pairs = stored(both.select("a", "b", "n", "m", "x", "y").mapInArrow(near, "a long, b long"), "near-pairs")
    both = pairs.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``root`` it is connected to, for every node with a link.

    Alternates two steps that hang a node's larger and smaller neighbours under its smallest one, until
    every tree is a star. Edges never multiply and no node's neighbours are gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least).distinct(), "links")


def similarity_groups(docs: DataFrame, words: int = 5, threshold: str = "0.8") -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest linked id."""
    limit = Fraction(threshold)
    found = stored(_profiles(docs, words), "shingle-profiles")
    profiles = found.where("shingle is null")
    frequent = _most_frequent(found.where("shingle is not null").select("shingle", "n"))
    nodes = profiles.where("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("node"), *[F.min(c).alias(c) for c in BITS])
    nodes = stored(nodes, "shingle-nodes")
    node_table = with_small_side(nodes, nodes.count())

    of_signature = Window.partitionBy("signature")
    rows = _signature_rows(docs, frequent, words, limit)
    drawn = F.struct(F.xxhash64("signature", "set_id"), "set_id", "n")
    rows = rows.withColumn("low", F.min(drawn).over(of_signature)).withColumn("high", F.max(drawn).over(of_signature))
    shared = stored(
        rows.where("low != high").select("signature", "set_id", "n", F.col("low.set_id").alias("with_id"), F.col("low.n").alias("with_n")).distinct(),
        "shared-signatures",
    )
    pairs = shared.where("set_id != with_id or n != with_n").select("set_id", "n", "with_id", "with_n").distinct()
    near = (
        pairs.join(node_table.alias("x"), ["set_id", "n"])
        .join(node_table.alias("y"), (F.col("with_id") == F.col("y.set_id")) & (F.col("with_n") == F.col("y.n")))
        .where(_may_be_similar("x", "y", limit))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), _distance("x", "y").alias("distance"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy("distance", "b")))
    )
    links = stored(_verified(near.where(F.col("rank") <= NEAREST).select("a", "b"), docs, words, limit), "first-links")

    placed = nodes.join(components(links), "node", "left").select("set_id", "n", "node", F.coalesce("root", "node").alias("root"))
    placed = stored(placed, "placed-nodes")
    members = shared.select("signature", "set_id", "n").join(with_small_side(placed, nodes.count()), ["set_id", "n"])
    apart = members.withColumn("low", F.min("root").over(of_signature)).withColumn("high", F.max("root").over(of_signature))
    # Two texts may share thousands of signatures. All with the same members count as one, so that a pair is not made for each.
    apart = apart.withColumn("members", F.bit_xor(F.xxhash64("node")).over(of_signature)).where("low != high")
    apart = apart.select(F.col("members").alias("signature"), "node", "n", "root").distinct()
    apart = stored(apart.join(node_table.select("node", *BITS), "node"), "open-signatures")
    # Members of a signature only meet those of about their size, the smaller set first.
    band = _size_band(F.col("n"), limit)
    smaller = apart.withColumn("band", F.explode(F.array(band, band + 1))).alias("x")
    in_order = F.struct("x.n", "x.node") < F.struct("y.n", "y.node")
    still_open = in_order & (F.col("x.root") != F.col("y.root")) & _may_be_similar("x", "y", limit)
    same = (F.col("x.signature") == F.col("y.signature")) & (F.col("x.band") == F.col("y.band"))
    open_pairs = smaller.join(apart.withColumn("band", band).alias("y"), same & still_open)
    open_pairs = open_pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    links = links.union(_verified(open_pairs, docs, words, limit))

    labelled = nodes.join(components(links), "node", "left").select("set_id", "n", F.coalesce("root", "node").alias("component_id"))
    return profiles.join(labelled, ["set_id", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, threshold: str = "0.8") -> DataFrame:
    """The documents whose id is the smallest of their group, with their columns as they came."""
    groups = similarity_groups(docs, words, threshold).where("component_id = doc_id").select(F.col("doc_id").alias("kept_id")).distinct()
    groups = stored(groups, "kept-documents")
    return docs.join(with_small_side(groups, groups.count()), docs["doc_id"] == groups["kept_id"], "left_semi")
