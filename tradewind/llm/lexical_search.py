"""Ranked search by words: the best documents for every query under a BM25-like integer score.

The index cuts the collection into blocks of documents and keeps, per block, each term's postings (document and
number of occurrences). A search pairs blocks with packs of queries and mixes two ways to read postings:

- short lists are read term at a time and summed into accumulators;
- these sums then act as one more posting list with a known greatest value, and are read together with the long
  lists document at a time. Lists whose greatest values cannot add up to the current k-th score propose no documents;
  they are only looked up, by binary search, for documents that the other lists propose and that can still make it.

Results are exact. Terms are runs of ASCII letters, digits and any non-ASCII characters, with only A-Z
lower-cased. Defined results for odd input: null texts and texts without a term are not ranked and not counted; rows that share
a query id form one query, and rows without an id take no part; of documents with one id each is ranked by itself;
equal scores go to the smaller id, so of equal rows each takes a rank; an empty table gives no rows; further columns are not used.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import beside_each, stored

# A block ends after so many documents or bytes of text.
BLOCK_ROWS, BLOCK_BYTES = 16_384, 16 << 20
# Queries with so many terms in all travel together.
PACK_TERMS = 50_000
# Documents read at a time, and the share of a block's documents up to which a posting list is short.
WINDOW, SHORT_SHARE = 4096, 1 / 64
INDEX_SCHEMA = "block long, documents long, length long, ids binary, lengths binary, terms array<string>, df array<int>, postings binary, counts binary"

# Bytes that belong to no term become spaces; A-Z become a-z.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Index the whole texts of ``docs`` (doc_id, text); the result can be stored and searched many times."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), count()
        names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
        numbers = ids = lengths = found = times = held = None

        def start() -> None:
            nonlocal numbers, ids, lengths, found, times, held
            numbers, ids, lengths, found, times, held = defaultdict(count().__next__), [], [], [], [], 0

        def block() -> pa.RecordBatch:
            terms, tf = np.concatenate(found), np.concatenate(times)
            order = np.argsort(terms, kind="stable")
            members = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) for x in found])
            df = np.bincount(terms, minlength=len(numbers)).astype(np.int32)
            row = [(task << 33) + next(number), len(ids), sum(lengths), np.array(ids, np.int64).tobytes(), np.array(lengths, np.int64).tobytes()]
            row += [[t.decode() for t in numbers], df, members[order].tobytes(), tf[order].tobytes()]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        start()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                occurring = Counter(terms_of(text.as_py()))
                if not occurring:
                    continue
                ids.append(doc_id)
                lengths.append(occurring.total())
                found.append(np.fromiter(map(numbers.__getitem__, occurring), np.int32, len(occurring)))
                times.append(np.fromiter(occurring.values(), np.int32, len(occurring)))
                held += len(text.as_buffer())
                if len(ids) >= BLOCK_ROWS or held >= BLOCK_BYTES:
                    yield block()
                    start()
        if ids:
            yield block()

    return docs.where("text is not null and doc_id is not null").select("doc_id", "text").mapInArrow(blocks, INDEX_SCHEMA)


def _query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query: ``item_id, term``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), batch.column("text").to_pylist(), strict=True):
                terms = [t.decode() for t in dict.fromkeys(terms_of(text))]
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(terms), pa.int64()), pa.array(terms, pa.string())], ["item_id", "term"])

    known = queries.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    return known.mapInArrow(split, "item_id long, term string").distinct()


def _query_packs(index: DataFrame, terms: DataFrame, documents: int) -> DataFrame:
    """Queries with their terms' weights, several to a row: ``pack, items``."""
    lists = index.select(F.explode(F.arrays_zip("terms", "df")).alias("of")).select(F.col("of.terms").alias("term"), F.col("of.df").alias("df"))
    df = lists.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1))).cast("long").alias("weight")
    weighted = stored(terms.join(df, "term").select("item_id", "term", weight), "query-terms")
    packs = ceil(weighted.count() / PACK_TERMS) or 1
    items = weighted.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    pack = F.pmod(F.xxhash64("item_id"), F.lit(packs)).alias("pack")
    return items.groupBy(pack).agg(F.collect_list(F.struct("item_id", "terms", "weights")).alias("items"))


def best_in_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents of a block (places and scores) for one query.

    ``lists`` holds the documents of each term, ascending, and what the term adds to their scores.
    """
    short = [x for x in lists if len(x[0]) <= max(64, SHORT_SHARE * len(ids))]
    together = [x for x in lists if len(x[0]) > max(64, SHORT_SHARE * len(ids))]
    if short:
        sums = np.zeros(len(ids), np.int64)
        for docs, gains in short:
            sums[docs] += gains
        docs = np.flatnonzero(sums)
        together.append((docs, sums[docs]))
    together = sorted((x for x in together if len(x[0])), key=lambda x: x[1].max())
    reach = np.cumsum([0, *(gains.max() for _, gains in together)])
    best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for start in range(0, len(ids), WINDOW):
        # Even all together, the first lists add less than the least score that counts.
        idle = int(np.searchsorted(reach, least, side="left")) - 1
        sums = np.zeros(WINDOW, np.int64)
        for docs, gains in together[idle:]:
            a, b = np.searchsorted(docs, (start, start + WINDOW))
            sums[docs[a:b] - start] += gains[a:b]
        proposed = np.flatnonzero(sums)
        for i in range(idle, 0, -1):
            proposed = proposed[sums[proposed] + reach[i] >= least]
            docs, gains = together[i - 1]
            at = np.minimum(np.searchsorted(docs, proposed + start), len(docs) - 1)
            sums[proposed] += np.where(docs[at] == proposed + start, gains[at], 0)
        proposed = proposed[sums[proposed] >= least]
        best, scores = np.append(best, proposed + start), np.append(scores, sums[proposed])
        order = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[order], scores[order]
        if len(best) == k:
            least = max(1, int(scores[-1]))
    return best, scores


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents for every row of ``queries`` (item_id, text)."""
    size = index.agg(F.sum("documents"), F.sum("length"), F.count("*")).first()
    documents, length, blocks = (x or 0 for x in size)
    packs = stored(_query_packs(index, _query_terms(queries), documents), "query-packs")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                array = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
                ids, postings, df = array("ids", np.int64), array("postings", np.int32), row["df"].values.to_numpy()
                norms = 10 + 90 * array("lengths", np.int64) * documents // length
                # What a posting adds to a score, before its term's weight.
                tf = array("counts", np.int32).astype(np.int64)
                gains = 1_000_000_000 * tf // (1000 * tf + 8 * norms[postings])
                ends = np.cumsum(df, dtype=np.int64)
                place = dict(zip(row["terms"].values.to_pylist(), zip((ends - df).tolist(), ends.tolist(), strict=True), strict=True))
                for item in row["items"].as_py():
                    spans = [(place[t], w) for t, w in zip(item["terms"], item["weights"], strict=True) if w and t in place]
                    found, scores = best_in_block([(postings[a:b], gains[a:b] * w) for (a, b), w in spans], ids, k)
                    columns = [np.full(len(found), item["item_id"]), ids[found], scores]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    found = beside_each(index, packs, blocks).mapInArrow(best, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Index ``docs`` and return the ``k`` best documents for every query."""
    return search(stored(build_index(docs), "lexical-index", rows_at_once=1), queries, k)
