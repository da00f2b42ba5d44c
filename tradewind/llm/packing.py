"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. The packing is planned on the counts of piece lengths,
a table of at most ``capacity`` rows whatever the size of the collection: for each length, longest
first, single lengths and sums of two or three that fill its gap exactly are looked up and consumed as often
as all of them are available; what is left is packed best-fit. Each piece then finds its place from its length and its
number among the pieces of that length, so no task ever sees all pieces.

Defined results for odd input: a null or empty text is a document of just the end token; repeated rows
are packed each by itself; an empty table gives no sequences; ids are taken from ``doc_id`` and
further columns are ignored, whatever their names.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm.tables import stored, with_small_side

# How byte-level vocabularies split text into the units they merge in.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranked_vocabulary(spec: dict) -> tiktoken.Encoding | None:
    """The same vocabulary for the faster merging of ``tiktoken``, if ids follow the order of merges."""
    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    if any(vocab.get(token) != 256 + i for i, token in enumerate(merged)):
        return None
    # Bytes that print stand for themselves, the others for the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printed}))}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(spelled[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Token ids of whole texts, equal to those of ``tokenizers`` without added special tokens.

    Byte-level vocabularies are merged by ``tiktoken``, which is several times faster; other vocabularies
    and texts that spell a special token are left to ``tokenizers``, which is loaded when the first of them comes.
    """

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        by_bytes = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not spec.get("normalizer")
        self.ranked = _ranked_vocabulary(spec) if by_bytes else None
        self.special = [token["content"] for token in spec["added_tokens"]]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def __call__(self, text: str) -> list[int]:
        if self.ranked is None or any(token in text for token in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.ranked.encode_ordinary(text)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    """Kept by a Python worker from task to task."""
    return TextEncoder(definition)


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize ``text`` and cut what exceeds ``capacity``; the first piece takes the odd length.

    ``tokens`` holds little-endian unsigned ids, of 16 bits if the vocabulary fits and 32 otherwise.
    ``task`` and ``number`` count the pieces of equal length.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id) <= 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "tokens", "task", "number"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    schema = pa.schema(list(zip(names, types, strict=True)))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _encoder(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                    first = len(ids) % capacity or capacity
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        part = ids[a:b]
                        rows.append((doc_id, k, a, b - a, zlib.crc32(part), part.astype(kind).tobytes(), task, int(seen[b - a])))
                        seen[b - a] += 1
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        pieces,
        "doc_id long, piece int, start long, length long, ids_crc32 long, tokens binary, task int, number long",
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Groups of lengths that share a sequence, and how many sequences each group fills."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(*lengths: int) -> int:
        """Use the group as often as its lengths are available."""
        times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
        if times:
            for x in lengths:
                left[x] -= times
            plan.append((lengths, times))
        return times

    def exact_pairs(total: int) -> np.ndarray:
        """The larger halves of the available pairs with this sum, largest first."""
        high = np.arange(total - 1, (total - 1) // 2, -1)
        return high[(left[high] > 0) & (left[total - high] > 0)]

    for length in range(capacity, 0, -1):
        gap = capacity - length
        if left[length] and not gap:
            take(length)
        if left[length] and gap:
            take(length, gap)
        for a in exact_pairs(gap).tolist() if left[length] and gap > 1 else ():
            take(length, a, gap - a)
        for a in range(gap - 2, (gap - 1) // 3, -1) if left[length] and gap > 2 else ():
            if not left[length]:
                break
            for b in exact_pairs(gap - a).tolist() if left[a] else ():
                if b <= a:
                    take(length, a, b, gap - a - b)
    for length in range(capacity, 0, -1):
        while left[length]:
            group, gap = [length], capacity - length
            while True:
                fits = np.flatnonzero(left[: gap + 1] > 0)
                fits = [x for x in fits[::-1].tolist() if left[x] > group.count(x)]
                if not fits:
                    break
                group.append(fits[0])
                gap -= fits[0]
            take(*group)
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of all documents with ``tokens``, their ``sequence_id`` and their ``offset`` in it."""
    pieces = stored(cut_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces")
    per_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r[0]: r[1] for r in per_task.groupBy("length").agg(F.sum("n")).collect()}

    places, sequence = [], 0
    used = dict.fromkeys(counts, 0)
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    # Lengths are below 2**20 and numbers below 2**43, so one sorted key finds a piece's place.
    keys = (places[:, 0] << 43) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 43) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + number.to_numpy() - places[at, 1], "offset": places[at, 3]})

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    before = with_small_side(per_task.select("task", "length", earlier.alias("before")), per_task.count())
    numbered = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*", "tokens")
