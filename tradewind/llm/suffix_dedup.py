"""Remove byte passages that occur more than once anywhere in a collection.

Texts are UTF-8 bytes. Each string of ``length`` bytes (400 by default) that starts at two or more places is removed at
all of them. Neighbouring strings with the same smallest 32-byte hash form a segment; equal strings have
equal smallest hashes, so only segments that share this anchor can match, and most of a collection is
never sorted. Segments are brought together by anchor into shards of bounded size. Each shard gets a
suffix array by Larsson-Sadakane refinement and its common prefixes by Kasai's rule, in numpy. An anchor with more
text than a shard is spread over several; these deal out their strings' hashes by ranges, and binary search in
the merged ranges finds the strings that several shards hold.

Passages can also be found by their number of words, however few bytes these have: each word becomes a
32-bit code, and the same search runs over the codes, in the same steps as that over the bytes. White space between
words does not count there. Anchors of words are negative, those of bytes are not, so both never share a shard.

Defined results for odd input: null and empty texts have no bytes; texts shorter than ``length`` stay
whole; repeated rows are copies and lose everything that is long enough; an empty table gives no rows;
further columns are kept, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.tables import stored

LENGTH = 400
GRAM = 32
PIECE = 1 << 18
SHARD_BYTES = 1 << 18
# So many shards' worth of hashes meet in one task when the shards of an anchor are merged.
SHARDS_PER_RANGE = 8
CODES = np.dtype("<u4")
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes or codes that start at each place, from hashes of doubled width."""
    h, found, width, offset = data.astype(np.uint64) + np.uint64(1), None, 1, 0
    n = len(data) - length + 1
    while True:
        if length & width:
            part = h[offset : offset + n]
            found = part.copy() if found is None else _mix(found, part)
            offset += width
        if offset == length:
            return found
        h = _mix(h[:-width], h[width:])
        width *= 2


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= b
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(32)
    return out


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        h = np.minimum(h[:-done], h[done:])
        done *= 2
    return np.minimum(h[: len(h) - (width - done)], h[width - done :])


def _side_by_side(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Neighbouring texts joined by line breaks: the first one's number, all bytes, and where each text begins and ends.

    Short texts are so searched together. They have up to ``PIECE`` bytes, unless a single text is longer.
    """
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    first = held = 0
    for i, size in enumerate([*sizes.tolist(), PIECE + 1]):
        if i > first and held + size > PIECE:
            ends = np.cumsum(sizes[first:i] + 1) - 1
            yield first, np.frombuffer(b"\n".join([t.as_buffer() for t in texts[first:i]]), np.uint8), ends - sizes[first:i], ends
            first, held = i, 0
        held += size


def _in_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all words, and where each text begins and ends among them."""
    first, last = word_places(data)
    return word_codes(data, first, last), np.searchsorted(first, begins), np.searchsorted(first, ends)


def segments_of(data: np.ndarray, length: int, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, first string, number of strings, hash, self-overlap and text number of each segment of the texts in ``data``.

    The texts stand in order and have at least ``length`` bytes or codes each. What lies between them is left out.
    """
    gram = min(GRAM // data.itemsize, length)
    hashes = window_hashes(data, gram)
    anchors = _smallest(hashes, length - gram + 1)
    stops = ends - length + 1
    new = np.append(True, anchors[1:] != anchors[:-1])
    new[begins] = new[stops[stops < len(new)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(new)))
    texts = np.searchsorted(begins, starts, "right") - 1
    inside = (texts >= 0) & (starts < stops[texts])
    starts, counts, texts = starts[inside], counts[inside], texts[inside]
    values = anchors[starts]
    # How often the anchor occurs in its own segment: more than once, and the segment may repeat itself.
    # Only places whose hash ends like that of an anchor are compared.
    endings = np.zeros(1 << 16, bool)
    endings[values.astype(np.uint16)] = True
    at = np.flatnonzero(endings[hashes.astype(np.uint16)])
    known, number = np.unique(hashes[at], return_inverse=True)
    places = np.sort(number * len(data) + at)
    first = np.searchsorted(known, values) * len(data) + starts
    times = np.searchsorted(places, first + counts + length - gram) - np.searchsorted(places, first)
    raw = memoryview(data.tobytes())
    cuts = zip((starts * data.itemsize).tolist(), ((starts + counts + length - 1) * data.itemsize).tolist(), strict=True)
    digests = b"".join([hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in cuts])
    sign = np.uint64(data.dtype == CODES) << np.uint64(63)
    return (values >> np.uint64(1) | sign).view(np.int64), starts - begins[texts], counts, np.frombuffer(digests, np.int64), times > 1, texts


def _segments(texts: DataFrame, length: int, words: int | None) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "start", "n", "digest", "overlaps", "key"]
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, *block in _side_by_side(batch.column("text")):
                for (units, begins, ends), size in [(block, length), *([(_in_words(*block), words)] if words else [])]:
                    long = np.flatnonzero(ends - begins >= size)
                    if not len(long):
                        continue
                    # Only a text that stands alone can be longer than a piece.
                    pieces = range(0, len(units) - size + 1, PIECE) if len(begins) == 1 else [0]
                    for at in pieces:
                        piece = units[at : at + PIECE + size - 1] if len(pieces) > 1 else units
                        last = np.minimum(ends[long] - at, len(piece))
                        anchor, start, n, digest, overlaps, text = segments_of(piece, size, begins[long], last)
                        columns = anchor, start + at, n, digest, overlaps, keys[row + long[text]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.mapInArrow(find, "anchor long, start long, n long, digest long, overlaps boolean, key long")


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sort all suffixes of the segments in ``data``; ``ends[i]`` is the place of the mark that ends i's segment.

    Marks are smaller than any byte and differ, so suffixes stop at their segment's end. Groups of equal
    beginnings are refined by the rank of what follows, doubling the compared width; sorted ones are left alone.
    """
    size, place = len(data), np.arange(len(data))
    symbols = data if data.itemsize == 1 else np.unique(data, return_inverse=True)[1]
    symbols = np.where(place == ends, 0, symbols.astype(np.int64) + 1)
    bits = int(symbols.max(initial=1)).bit_length()
    key, width, left = np.zeros(size, np.int64), 63 // bits, ends - place
    for i in range(width):
        key <<= bits
        if i >= size:
            continue
        key[: size - i] |= symbols[i:] * (left[: size - i] > i)
    order = np.argsort(key)
    key = key[order]
    marks = np.searchsorted(key, 1)
    order[:marks].sort()
    new = np.append(True, (key[1:] != key[:-1]) | (key[1:] == 0))
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    slots = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(slots):
        group = order[slots]
        key = (rank[group] << 32) + rank[np.minimum(group + width, ends[group])]
        by = np.argsort(key)
        group, key = group[by], key[by]
        order[slots] = group
        new = np.append(True, key[1:] != key[:-1])
        rank[group] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        width *= 2
    return order


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the suffix sorted before its own and the length of their common prefix.

    By Kasai's rule the prefix shrinks by one from a place to the next wherever the bytes before both
    suffixes are equal. Only at the other places is it counted, eight bytes at a time.
    """
    size, place = len(data), np.arange(len(data))
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    inner = (place > 0) & (before > 0)
    inner[1:] &= (ends[:-1] != place[:-1]) & (ends[before[1:] - 1] != before[1:] - 1) & (data[:-1] == data[before[1:] - 1])
    fresh = np.flatnonzero(~inner)
    other = before[fresh]
    limit = np.where(other < 0, 0, np.minimum(ends[fresh] - fresh, ends[other] - other))
    step = 8 // data.itemsize
    words = np.ndarray(size, "<u8", np.append(data, np.zeros(step, data.dtype)), strides=(data.itemsize,))
    equal, open_ = np.zeros(len(fresh), np.int64), np.flatnonzero(limit > 0)
    while len(open_):
        unlike = words[fresh[open_] + equal[open_]] ^ words[other[open_] + equal[open_]]
        whole = unlike == 0
        # The lowest set bit lies in the first byte or code that differs.
        lowest = np.log2(np.where(whole, 1, unlike & (~unlike + np.uint64(1))).astype(float)).astype(np.int64)
        equal[open_] += np.where(whole, step, lowest // (8 * data.itemsize))
        open_ = open_[whole & (equal[open_] < limit[open_])]
    equal = np.minimum(equal, limit)
    last = np.cumsum(~inner) - 1
    return before, equal[last] - (place - fresh[last])


def repeated_strings(segments: list[bytes], length: int, kind: np.dtype) -> list[np.ndarray]:
    """For every string of each segment, whether it starts elsewhere in the shard too."""
    sizes = np.array([len(s) // kind.itemsize + 1 for s in segments])
    data = np.frombuffer(bytes(kind.itemsize).join([*segments, b""]), kind)
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    before, prefix = common_prefixes(data, ends, suffix_array(data, ends))
    long = np.flatnonzero(prefix >= length)
    found = np.zeros(len(data), bool)
    found[long] = found[before[long]] = True
    return [found[end - size : end - length] for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True)]


def _search_shards(live: DataFrame, length: int, words: int | None, parts: int) -> DataFrame:
    """The ``mask`` of repeated strings of every segment (anchor, digest) that has any.

    Where an anchor is spread over several shards, each of these has one row instead, with the joined mask of its segments,
    their ``digests`` and ``sizes``, and the hashes of all its strings as ``strings``.
    """
    schema = "anchor long, digest long, mask binary, shard long, parts long, digests binary, sizes binary, strings binary"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, last = [], 0, None
        group = itemgetter("anchor", "shard", "parts")
        longs, blobs = dict.fromkeys(("shard", "parts"), pa.int64()), dict.fromkeys(("digests", "sizes", "strings"), pa.binary())
        types = {"anchor": pa.int64(), "digest": pa.int64(), "mask": pa.binary()} | longs | blobs

        def shard() -> pa.RecordBatch:
            kind, size = (CODES, words) if rows and rows[0]["anchor"] < 0 else (np.dtype(np.uint8), length)
            out, masks = [], iter(repeated_strings([r["bytes"] for r in rows], size, kind) if rows else [])
            for (anchor, number, spread), members in groupby(rows, group):
                members = list(members)
                found = [mask | (row["times"] > 1) for row, mask in zip(members, masks, strict=False)]
                if spread == 1:
                    out += [(anchor, row["digest"], m.tobytes(), *[None] * 5) for row, m in zip(members, found, strict=True) if m.any()]
                    continue
                strings = [window_hashes(np.frombuffer(row["bytes"], kind), size) for row in members]
                numbers = [np.array([row["digest"] for row in members], np.int64), np.array([len(m) for m in found], np.int64)]
                out.append((anchor, None, np.concatenate(found).tobytes(), number, spread, *(x.tobytes() for x in [*numbers, np.concatenate(strings)])))
            columns = list(zip(*out, strict=True)) or [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

        for batch in batches:
            numbers = batch.drop_columns("bytes").to_pylist()
            for row, text in zip(numbers, batch.column("bytes"), strict=True):
                row["bytes"] = text.as_py()
                if rows and (held > SHARD_BYTES and group(row) != last or (row["anchor"] < 0) != (last[0] < 0)):
                    yield shard()
                    rows, held = [], 0
                last = group(row)
                rows.append(row)
                held += len(row["bytes"]) // (CODES.itemsize if row["anchor"] < 0 else 1)
        yield shard()

    together = live.repartition(parts, "anchor", "shard").sortWithinPartitions("anchor", "shard")
    return together.mapInArrow(search, schema)


def _merge_shards(found: DataFrame) -> DataFrame:
    """The ``mask`` of every segment with repeated strings, those that another shard holds included.

    The shards of an anchor deal out their hashes by ranges. Each range is merged by itself, and every shard gets back
    only those of its own hashes that another one has too. So neither a range nor an answer outgrows a few shards.
    """
    spread = found.where("strings is not null")

    def in_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "shard", "range", "hashes"]
        for batch in batches:
            for anchor, shard, parts, strings in zip(*(batch.column(c) for c in ("anchor", "shard", "parts", "strings")), strict=True):
                hashes, n = np.unique(np.frombuffer(strings.as_buffer(), np.uint64)), ceil(parts.as_py() / SHARDS_PER_RANGE)
                cuts = np.searchsorted(hashes, np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n - 1)) if n > 1 else []
                pieces = [(anchor.as_py(), shard.as_py(), i, p.tobytes()) for i, p in enumerate(np.split(hashes, cuts)) if len(p)]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True)], names)

    def held_elsewhere(lists: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in lists.column("hashes")]
        merged = np.sort(np.concatenate(hashes))
        twice = merged[1:][merged[1:] == merged[:-1]]
        shared = pa.array([h[_within(h, twice)].tobytes() for h in hashes], pa.binary())
        table = pa.table({"anchor": lists.column("anchor"), "shard": lists.column("shard"), "shared": shared})
        return table.filter(pa.array([len(x.as_buffer()) > 0 for x in shared], pa.bool_()))

    def masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                mask = np.frombuffer(row["mask"].as_buffer(), np.uint8)
                if row["shared"].is_valid:
                    known = np.sort(np.frombuffer(b"".join(row["shared"].as_py()), np.uint64))
                    mask = mask | _within(np.frombuffer(row["strings"].as_buffer(), np.uint64), known)
                digests, sizes = (np.frombuffer(row[c].as_buffer(), np.int64) for c in ("digests", "sizes"))
                if not mask.any():
                    continue
                for digest, part in zip(digests.tolist(), np.split(mask, np.cumsum(sizes)[:-1]), strict=True):
                    if part.any():
                        out.append((row["anchor"].as_py(), digest, part.tobytes()))
            columns = list(zip(*out, strict=True)) or [[]] * 3
            types = pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "digest", "mask"])

    ranges = spread.select("anchor", "shard", "parts", "strings").mapInArrow(in_ranges, "anchor long, shard long, range long, hashes binary")
    shared = ranges.groupBy("anchor", "range").applyInArrow(held_elsewhere, "anchor long, shard long, shared binary")
    shared = shared.groupBy("anchor", "shard").agg(F.collect_list("shared").alias("shared"))
    merged = spread.join(shared, ["anchor", "shard"], "left").mapInArrow(masks, "anchor long, digest long, mask binary")
    return found.where("strings is null").select("anchor", "digest", "mask").union(merged)


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values the sorted ``known`` ones hold, by binary search."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def repeated_spans(texts: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Per ``key`` of the ``texts`` (key, text) with repeated strings: their runs as ``spans``.

    A span has the first and past-the-last byte, or word if it is one of ``by_words``.
    """
    # So many words have at least one byte each and one between them.
    least = min(length, 2 * words - 1) if words else length
    found = stored(_segments(texts.where(F.octet_length("text") >= least), length, words), "text-segments")
    size = F.col("n") + F.when(F.col("anchor") < 0, words or 0).otherwise(length)
    distinct = found.groupBy("anchor", "digest", "n").agg(
        F.count("*").alias("times"), F.max("overlaps").alias("overlaps"), F.min(F.struct("key", "start")).alias("at")
    )
    distinct = stored(distinct, "distinct-segments")
    anchors = distinct.groupBy("anchor").agg(
        F.sum("times").alias("all"), F.count("*").alias("kinds"), F.max("overlaps").alias("any"), F.sum(size).alias("size")
    )
    spread = F.ceil(F.col("size") / SHARD_BYTES)
    live = distinct.join(anchors.where("all > 1 or any"), "anchor").select(
        F.col("at.key").alias("key"), F.col("at.start").alias("start"), "n", "anchor", "digest", "times",
        F.pmod("digest", spread).alias("shard"), spread.alias("parts"), F.expr("kinds = 1 and not any").alias("alone"),
    )
    live = stored(live, "live-segments")
    # The copies of a segment repeat all its strings. With no other segment at its anchor, there is nothing more to find.
    copied = live.where("alone").select("anchor", "digest", F.expr("cast(repeat(char(1), cast(n as int)) as binary)").alias("mask"))
    live = live.where("not alone")
    total = live.agg(F.sum(size)).first()[0] or 0

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "digest", "times", "shard", "parts"]
        for batch in batches:
            for row, data, begins, ends in _side_by_side(batch.column("text")):
                lists = batch.column("cuts").slice(row, len(begins))
                cuts = pa.Table.from_struct_array(lists.flatten())
                text = np.repeat(np.arange(len(begins)), lists.value_lengths().to_numpy())
                anchor, start, n = (cuts.column(c).to_numpy() for c in ("anchor", "start", "n"))
                raw, begin, end = [memoryview(data)], begins[text] + start, begins[text] + start + n + length - 1
                if (anchor < 0).any():
                    codes, begins, _ = _in_words(data, begins, ends)
                    raw.append(memoryview(codes.tobytes()))
                    word = begins[text] + start
                    begin = np.where(anchor < 0, word * CODES.itemsize, begin)
                    end = np.where(anchor < 0, (word + n + words - 1) * CODES.itemsize, end)
                for at in range(0, len(text), 1000):
                    places = zip(*((x[at : at + 1000]).tolist() for x in (anchor < 0, begin, end)), strict=True)
                    parts = pa.array([bytes(raw[by_words][a:b]) for by_words, a, b in places], pa.binary())
                    some = cuts.select(names).slice(at, 1000).combine_chunks()
                    yield from some.append_column("bytes", parts).to_batches()

    cuts = live.groupBy("key").agg(F.collect_list(F.struct("start", "n", "anchor", "digest", "times", "shard", "parts")).alias("cuts"))
    cuts = stored(cuts, "segment-cuts")
    held = texts.join(cuts, "key").dropDuplicates(["key"]).select("text", "cuts")
    sliced = held.mapInArrow(slices, "anchor long, digest long, times long, shard long, parts long, bytes binary")
    masks = stored(_search_shards(sliced, length, words, ceil(total / (8 * SHARD_BYTES)) + 1), "repeated-strings")
    masks = _merge_shards(masks).union(copied)

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, by_words, start = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "by_words", "start"))
            sizes = pc.binary_length(batch.column("mask")).to_numpy().astype(np.int64) + 1
            # Between two masks stands a zero, so no run goes on from one to the next.
            joined = np.frombuffer(b"\0".join([b"", *(m.as_buffer() for m in batch.column("mask")), b""]), np.int8)
            edges, firsts = np.flatnonzero(np.diff(joined)), np.cumsum(sizes) - sizes
            row = np.searchsorted(firsts, edges[::2], "right") - 1
            begin, end = (e - firsts[row] + start[row] for e in (edges[::2], edges[1::2]))
            end += np.where(by_words[row], words or 0, length) - 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[row], by_words[row], begin, end)], ["key", "by_words", "begin", "end"])

    runs = found.select("key", "start", "anchor", "digest").join(masks, ["anchor", "digest"])
    runs = runs.select("key", (F.col("anchor") < 0).alias("by_words"), "start", "mask")
    runs = runs.mapInArrow(join_runs, "key long, by_words boolean, begin long, end long")
    return runs.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("by_words", "begin", "end"))).alias("spans"))


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each word of a text."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def word_codes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 32-bit code for each word of a text: the upper half of a 64-bit polynomial over its bytes."""
    factor = 0x9E3779B97F4A7C15
    powers = lambda x: np.cumprod(np.append(np.uint64(1), np.full(len(data), x, np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(factor)[:-1], dtype=np.uint64))
    # Dividing by the factor's power at a word's begin makes equal words equal wherever they stand.
    values = (sums[ends] - sums[begins]) * powers(pow(factor, -1, 1 << 64))[begins]
    return (values >> np.uint64(32)).astype(CODES)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch as one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((begin, end))
    return out


def _without(raw: bytes, joined: list[tuple[int, int]]) -> bytes:
    begins, ends = [0, *(b for _, b in joined)], [*(a for a, _ in joined), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(begins, ends, strict=True))


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text, ...``): ``row``, the ``kept`` bytes, ``n_bytes``, removed ``spans`` and remaining ``text``.

    With ``words``, the remaining text lacks repeated passages of so many words too, also those of fewer than ``length``
    bytes. A character cut in two goes whole from it.
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.xxhash64("doc_id", text).alias("key")
    spans = stored(repeated_spans(docs.select(key, text.alias("text")), length, words), "repeated-spans")

    # One function for all results, as each further one would keep a Python process of its own beside every task.
    @F.pandas_udf("kept binary, spans array<struct<begin: long, end: long>>, text string")
    def cut(texts, found):
        out = []
        for text, spans in zip(texts, found, strict=True):
            if text is None:
                out.append((None, None, None))
                continue
            raw = text.encode()
            strings = _joined([(s["begin"], s["end"]) for s in spans if not s["by_words"]])
            passages = [(s["begin"], s["end"]) for s in spans if s["by_words"]]
            kept = left = _without(raw, strings)
            if passages:
                first, last = word_places(np.frombuffer(raw, np.uint8))
                left = _without(raw, _joined([*strings, *((int(first[a]), int(last[b - 1])) for a, b in passages)]))
            out.append((kept, [{"begin": a, "end": b} for a, b in strings], left.decode(errors="ignore")))
        return pd.DataFrame(out, columns=["kept", "spans", "text"])

    # Only texts that lose something go through Python.
    text, touched = F.coalesce(F.col("row.text"), F.lit("")), F.col("spans").isNotNull()
    joined = docs.select(everything, key).join(spans, "key", "left")
    joined = joined.select("row", touched.alias("touched"), cut(F.when(touched, text), "spans").alias("cut"))
    return joined.select(
        "row", F.octet_length(text).cast("long").alias("n_bytes"), F.coalesce("cut.kept", text.cast("binary")).alias("kept"),
        F.coalesce("cut.spans", F.array().cast("array<struct<begin: long, end: long>>")).alias("spans"),
        F.when(F.col("touched"), F.col("cut.text")).otherwise(F.col("row.text")).alias("text"),
    )


def keep_unrepeated_text(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``."""
    return remove_repeats(docs, length, words).select(*[F.col("text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])


def repeat_report(docs: DataFrame, words: int | None = None) -> DataFrame:
    """Per document: its bytes, those in repeated strings, the runs they form, a digest of the rest, and the remaining text.

    With ``words``, only the text also lacks shorter repeated passages of so many words.
    """
    found = remove_repeats(docs.select("doc_id", "text"), words=words)
    return found.select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "text",
    )
