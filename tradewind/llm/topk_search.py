"""Exact nearest neighbours by integer inner product, from an impact-ordered index.

The index holds blocks of vectors. In a block, every (vector, dimension) entry is a posting, and
postings are kept in segments by the size of their quantised component, largest first. A search adds
segments to the scores of all its queries at once. What the rest can still add to a vector is bounded
by the norm of its unread components; once few vectors can reach a query's current k-th score, reading
stops and exactly those vectors are scored in full. No result is ever approximate.

Queries and vectors both come in blocks. The much smaller query blocks travel to every task, the index is dealt out
once, and each pair of blocks passes on k rows a query. Defined results for odd input: vectors that are null or hold a null, infinite or NaN
component take no part; of vectors with one id the smallest counts; missing trailing components are 0;
equal scores go to the smaller id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import beside_each, stored

BLOCK_ROWS, QUERY_ROWS = 10_000, 4096
# Queries of a block that are compared at once.
TOGETHER = 256
LEVEL_WIDTH = 16
INDEX_SCHEMA = "block long, dims int, ids binary, vectors binary, members binary, segments binary"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of whole numbers ``floor(scale * x)``, one row per id."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    fit = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(fit)
    return usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _segments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of all posting segments in reading order, and (level, dimension, start, end) of each."""
    level = np.abs(x) // LEVEL_WIDTH
    rows, dims = np.nonzero(x)
    order = np.lexsort((rows, dims, -level[rows, dims]))
    rows, dims = rows[order], dims[order]
    levels = level[rows, dims]
    starts = np.flatnonzero(np.diff(levels, prepend=-1) | np.diff(dims, prepend=-1))
    ends = np.append(starts[1:], len(rows))[: len(starts)]
    return rows.astype(np.int32), np.stack([levels[starts], dims[starts], starts, ends], 1).astype(np.int64)


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack the output of ``usable_vectors`` into blocks of at most ``block_rows`` with their postings."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, block_rows):
                batch = whole.slice(at, block_rows)
                x = _matrix(batch.column("vector"))
                members, segments = _segments(x)
                ids = batch.column("id").to_numpy().astype(np.int64)
                parts = [pa.array([v.tobytes()], pa.binary()) for v in (ids, x, members, segments)]
                head = [pa.array([(task << 33) + n], pa.int64()), pa.array([x.shape[1]], pa.int32())]
                n += 1
                yield pa.RecordBatch.from_arrays([*head, *parts], ["block", "dims", "ids", "vectors", "members", "segments"])

    return vectors.mapInArrow(blocks, INDEX_SCHEMA)


def _search_block(query_ids, queries, ids, x, members, segments, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The k best vectors of a block for each query: (query ids, vector ids, scores)."""
    width = max(x.shape[1], queries.shape[1])
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    own = ids[:, None] == query_ids[None, :]
    scores = np.zeros((len(ids), len(query_ids)))
    unread = (x.astype(float) ** 2).sum(1)
    norms = np.sqrt((queries.astype(float) ** 2).sum(1))
    few = max(4 * k, len(ids) // 50) * len(query_ids)
    possible = ~own
    levels = np.unique(segments[:, 0])[::-1]
    read = 0
    for level in levels:
        for _, d, a, b in segments[segments[:, 0] == level].tolist():
            rows = members[a:b]
            values = x[rows, d].astype(float)
            scores[rows] += values[:, None] * queries[:, d]
            unread[rows] -= values**2
            read += b - a
        if 4 * read < len(members) or len(ids) <= k:
            continue
        # A little is added for rounding, so that the bound holds in floating point too.
        slack = np.sqrt(np.maximum(unread, 0))[:, None] * norms * (1 + 1e-9) + 1e-6
        low = np.where(own, -np.inf, scores - slack)
        reached = np.partition(low, len(ids) - k, axis=0)[len(ids) - k]
        possible = (scores + slack >= reached) & ~own
        if possible.sum() <= few:
            break
    for j, query in enumerate(queries):
        found = np.flatnonzero(possible[:, j])
        exact = x[found] @ query
        best = np.lexsort((ids[found], -exact))[:k]
        yield np.full(len(best), query_ids[j]), ids[found[best]], exact[best]


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best vectors for every query but the query itself."""
    packs = build_index(queries.coalesce(max(1, queries.rdd.getNumPartitions() // 16)), QUERY_ROWS)
    packs = stored(packs.select(*[F.col(c).alias(f"query_{c}") for c in ("dims", "ids", "vectors")]), "query-blocks")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda row, name, kind=np.int64: np.frombuffer(row[name], kind)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids, vectors = whole(row, "query_ids"), whole(row, "query_vectors").reshape(-1, row["query_dims"])
                block = whole(row, "ids"), whole(row, "vectors").reshape(-1, row["dims"]), whole(row, "members", np.int32)
                for at in range(0, len(query_ids), TOGETHER):
                    some = slice(at, at + TOGETHER)
                    found = _search_block(query_ids[some], vectors[some], *block, whole(row, "segments").reshape(-1, 4), k)
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = beside_each(index, packs, index.count()).mapInArrow(best, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Search all vectors for the neighbours of those rows for which ``is_query`` (over ``id``) holds."""
    usable = stored(usable_vectors(vectors, id_col, vector_col, scale), "whole-vectors")
    return search(stored(build_index(usable), "impact-index"), usable.where(is_query), k)
