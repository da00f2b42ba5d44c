"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find the usual forms. A linear-chain conditional random field adds what they miss, such as phone numbers
without a country code, addresses written to escape harvesters, or cards with unusual separators. It reads
the shapes of words and numbers (kind, case, length) around each token and a few words seen in training, and is trained
from the phrases in ``pii_examples``. Every such form holds a digit or an at-sign, so a text's sequences
are the stretches around these, and each is labelled as a whole by Viterbi decoding, many at once.

Spans are counted in code points, end exclusive. Defined results for odd input: null and empty texts have none; texts
of any length are read whole, long stretches in overlapping pieces; repeated rows get equal results; an empty table
gives no rows; further columns are not used.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm import pii_examples

KINDS = ("email", "ip", "card", "phone")
LABELS = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]

# Each also takes a run of characters that leads to no match, so that no run is tried again from its middle.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

AT_SIGN = r"@|[(\[]\s?at\s?[)\]]"
MARK = re.compile(rf"[0-9]+|{AT_SIGN}")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
CONTEXT = 40
# A longer stretch is read in pieces; spans are much shorter than what two pieces share.
PIECE, SHARED = 1 << 16, 400


def digits_of(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = digits_of(text)[::-1]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in re.findall(r"[0-9]+", text)]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find: leftmost matches, not overlapping within a kind."""
    found = [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if m[1] and is_ip(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if is_card(m[0])]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def stretches(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Parts of the text around digits and at-signs: first and past-the-last character, and which starts count in it."""
    start = end = None
    for mark in MARK.finditer(text):
        if start is not None and mark.start() - CONTEXT <= end:
            end = mark.end() + CONTEXT
            continue
        if start is not None:
            yield from _pieces(start, min(end, len(text)))
        start, end = max(0, mark.start() - CONTEXT), mark.end() + CONTEXT
    if start is not None:
        yield from _pieces(start, min(end, len(text)))


def _pieces(start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
    first = start
    while end - start > PIECE:
        cut = start + PIECE - SHARED // 2
        yield start, start + PIECE, first, cut
        start, first = start + PIECE - SHARED, cut
    yield start, end, first, end


def _shape(token: str) -> str:
    if "0" <= token[0] <= "9":
        return f"{min(len(token), 20)} digits"
    if token.isalpha():
        return "lower" if token.islower() else "upper" if len(token) > 1 and token.isupper() else "Mixed"
    return token


@dataclass
class Tagger:
    """Weights of the field: of the features of single tokens (``emit``) and between labels (``move``)."""

    shapes: dict[str, int]
    words: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def features(self, sequences: list[list[tuple[str, bool]]]) -> np.ndarray:
        """Rows of ``emit`` for every token of (text, whether space precedes) in all sequences, one after another."""
        margin = 4
        shape, word, space = [0] * margin, [0] * margin, [0] * margin
        for tokens in sequences:
            # Number 0 stands for what lies outside, 1 for everything that training has not seen.
            shape += [self.shapes.get(_shape(t), 1) for t, _ in tokens] + [0] * margin
            word += [self.words.get(t.lower(), 1) for t, _ in tokens] + [0] * margin
            space += [s for _, s in tokens] + [0] * margin
        shape, word, space = (np.array(x, np.int64) for x in (shape, word, space))
        inside = np.concatenate([np.arange(0), *_places([len(s) for s in sequences], margin)])
        n_shapes, n_words = len(self.shapes) + 2, len(self.words) + 2
        at = lambda x, offset: x[inside + offset]
        columns = [(at(shape, i) * 2 + at(space, i), 2 * n_shapes) for i in range(-3, 4)]
        columns += [(at(word, i), n_words) for i in range(-4, 2)]
        columns += [(at(shape, i) * n_shapes + at(shape, i + 1), n_shapes**2) for i in range(-2, 2)]
        firsts = np.cumsum([0, *(size for _, size in columns)])
        return np.stack([c + first for (c, _), first in zip(columns, firsts, strict=False)], 1)

    def n_features(self) -> int:
        n_shapes, n_words = len(self.shapes) + 2, len(self.words) + 2
        return 14 * n_shapes + 6 * n_words + 4 * n_shapes**2

    def label(self, sequences: list[list[tuple[str, bool]]]) -> list[np.ndarray]:
        """The likeliest labels of each sequence; those of similar length are decoded together."""
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while order:
            n = max(1, min(len(order), 100_000 // max(1, len(sequences[order[-1]]))))
            some, order = order[-n:], order[:-n]
            for i, labels in zip(some, self._viterbi([sequences[i] for i in some]), strict=True):
                found[i] = labels
        return found

    def _viterbi(self, sequences: list[list[tuple[str, bool]]]) -> Iterator[np.ndarray]:
        sizes = np.array([len(s) for s in sequences])
        scores = _padded(self.emit[self.features(sequences)].sum(1), sizes)
        came = np.zeros(scores.shape, np.int8)
        best = scores[:, 0]
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.move
            came[:, t] = ways.argmax(1)
            # Sequences that have ended keep their scores.
            best = np.where((t < sizes)[:, None], ways.max(1) + scores[:, t], best)
        labels, now = np.zeros(scores.shape[:2], np.int64), best.argmax(1)
        for t in range(scores.shape[1] - 1, -1, -1):
            labels[:, t] = now
            now = np.where(t < sizes, came[np.arange(len(sizes)), t, now], now)
        return (row[:n] for row, n in zip(labels, sizes, strict=True))


def _places(sizes: list[int], margin: int) -> Iterator[np.ndarray]:
    at = margin
    for n in sizes:
        yield np.arange(at, at + n)
        at += n + margin


def _padded(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0)), *rows.shape[1:]), rows.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows
    return out


def tokens_of(text: str) -> list[tuple[str, int, int, bool]]:
    """Words, numbers and single signs with their places, and whether space precedes them."""
    found, last = [], 0
    for m in TOKEN.finditer(text):
        found.append((m[0], *m.span(), m.start() > last))
        last = m.end()
    return found


def labelled_examples(seed: int = 1, repeats: int = 5) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Texts with their spans: every phrase with several values of its kind."""
    rng, out = random.Random(seed), []
    for kind, phrases in pii_examples.PHRASES.items():
        for phrase in phrases:
            values = pii_examples.VALUES[kind]
            for value in rng.sample(values, min(repeats if kind else 2 * repeats, len(values))):
                at = phrase.index("_")
                out.append((phrase.replace("_", value, 1), [(kind, at, at + len(value))] if kind else []))
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train_tagger(examples: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 80, rate: float = 0.5, penalty: float = 0.02) -> Tagger:
    """Maximise the penalised likelihood of the labels by gradient steps scaled per weight (AdaGrad)."""
    sequences, truth = [], []
    for text, spans in examples:
        tokens = tokens_of(text)
        sequences.append([(t, space) for t, _, _, space in tokens])
        for _, a, b, _ in tokens:
            inside = next(((kind, a == start) for kind, start, end in spans if start <= a and b <= end), None)
            truth.append(LABELS.index(f"{'B' if inside[1] else 'I'}-{inside[0]}") if inside else 0)
    shapes = {s: i for i, s in enumerate(sorted({_shape(t) for s in sequences for t, _ in s}), 2)}
    often = Counter(t.lower() for s in sequences for t, _ in s if t.isalpha())
    model = Tagger(shapes, {w: i for i, w in enumerate(sorted(w for w, n in often.items() if n > 3), 2)}, np.empty(0), np.zeros((len(LABELS), len(LABELS))))
    model.emit = np.zeros((model.n_features(), len(LABELS)))

    rows, sizes = model.features(sequences), np.array([len(s) for s in sequences])
    wanted = _padded(np.eye(len(LABELS))[truth], sizes)
    length = wanted.shape[1]
    live = np.arange(length) < sizes[:, None]
    seen_moves = np.einsum("stk,stl->kl", wanted[:, :-1], wanted[:, 1:])
    by_feature = np.argsort(rows.ravel(), kind="stable")
    features, firsts = np.unique(rows.ravel()[by_feature], return_index=True)
    squares = [np.full((len(features), len(LABELS)), 1e-6), np.full(model.move.shape, 1e-6)]
    for _ in range(steps):
        scores = _padded(model.emit[rows].sum(1), sizes)
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            step = _log_sum(ahead[-1][:, :, None] + model.move, 1) + scores[:, t]
            ahead.append(np.where(live[:, t, None], step, ahead[-1]))
        for t in range(length - 1, 0, -1):
            step = _log_sum(model.move + (scores[:, t] + behind[-1])[:, None, :], 2)
            behind.append(np.where(live[:, t, None], step, behind[-1]))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        expected = np.exp(ahead + behind - total) - wanted
        pairs = ahead[:, :-1, :, None] + model.move + (scores + behind)[:, 1:, None, :] - total[..., None]
        moves = (np.exp(pairs) * live[:, 1:, None, None]).sum((0, 1)) - seen_moves
        emitted = np.repeat(expected[live], rows.shape[1], 0)[by_feature]
        gradients = [np.add.reduceat(emitted, firsts) + penalty * model.emit[features], moves + penalty * model.move]
        for square, gradient in zip(squares, gradients, strict=True):
            square += gradient**2
        model.emit[features] -= rate * gradients[0] / np.sqrt(squares[0])
        model.move = model.move - rate * gradients[1] / np.sqrt(squares[1])
    return model


def _plausible(kind: str, whole: str, start: int, end: int) -> bool:
    """Whether a labelled span can be what its label says, whatever its form."""
    text = whole[start:end]
    if kind == "phone":
        # Part of a longer number, such as a book's, is none.
        if re.search(r"[0-9][./-]?$", whole[max(0, start - 2) : start]) or re.match(r"[./-]?[0-9]", whole[end : end + 2]):
            return False
        return 7 <= len(digits_of(text)) <= 15 and not re.search(r"[^0-9\s()./+-]", text)
    return is_card(text) if kind == "card" else is_ip(text) if kind == "ip" else bool(re.search(rf"\w\s?(?:{AT_SIGN})\s?\w", text))


def tagged_spans(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int]]]:
    """What the field finds in each text."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    parts = [(i, part, tokens_of(text[part[0] : part[1]])) for i, text in enumerate(texts) for part in stretches(text)]
    for (i, part, tokens), labels in zip(parts, model.label([[(t, s) for t, _, _, s in x[2]] for x in parts]), strict=True):
        offset, _, first, last = part
        k = 0
        while k < len(tokens):
            label, start = int(labels[k]), k
            k += 1
            if label == 0:
                continue
            kind = KINDS[(label - 1) // 2]
            while k < len(tokens) and labels[k] == LABELS.index(f"I-{kind}"):
                k += 1
            a, b = tokens[start][1] + offset, tokens[k - 1][2] + offset
            if first <= a < last and _plausible(kind, texts[i], a, b):
                found[i].append((kind, a, b))
    return found


def _apart(added: list[tuple[str, int, int]], known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The ``added`` spans that overlap no ``known`` one; both may be many."""
    starts = sorted(a for _, a, _ in known)
    reach = list(accumulate((b for _, _, b in sorted(known, key=lambda x: x[1])), max))
    before = lambda end: bisect_left(starts, end)
    return [x for x in added if not before(x[2]) or reach[before(x[2]) - 1] <= x[1]]


def find_personal_data(docs: DataFrame, model: Tagger | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, whether a pattern found it) of every row, by kind and then start."""
    shared = docs.sparkSession.sparkContext.broadcast(model or train_tagger(labelled_examples()))
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts, rows = [t or "" for t in batch.column("text").to_pylist()], []
                for text, added in zip(texts, tagged_spans(texts, shared.value), strict=True):
                    known = pattern_spans(text)
                    new = _apart(added, known)
                    spans = [(KINDS.index(x[0]), *x[1:], True) for x in known] + [(KINDS.index(x[0]), *x[1:], False) for x in new]
                    rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in sorted(spans)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind_type)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document how many spans the patterns found of each kind, a digest of these, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
