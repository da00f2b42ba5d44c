"""Language identification by sparse logistic regression on character n-grams.

A text's features are its hashed runs of one to three characters, weighted by term frequency and
inverse document frequency. A multinomial model is trained with follow-the-regularised-leader, whose
L1 penalty keeps most weights at zero and whose L2 penalty bounds the rest. Its probabilities are then
calibrated by one temperature, chosen on texts left out of the training.

Document frequencies count every labelled text. The model itself is fitted on the driver to a bounded
sample of about ``sample_size`` labelled texts, the same number from each language where there are
enough. Prediction reads whole texts in bounded pieces. Defined results for odd input: a text that is null or has no letter is
``und`` with score 0, and so is every text if nothing is labelled; repeated rows get equal results;
an empty table gives no rows; further columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.tables import with_small_side

N_FEATURES = 1 << 16
PIECE_CHARS = 1 << 20
LETTER = r"\p{L}"


def hashed_ngrams(codes: np.ndarray) -> np.ndarray:
    """Feature numbers of the 1-, 2- and 3-character runs that start at each character (3 columns).

    ``codes`` ends with two characters that only continue runs.
    """
    c = codes.astype(np.uint64)
    one = (c[:-2] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    two = (one ^ c[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F)
    three = (two ^ c[2:]) * np.uint64(0x165667B19E3779F9)
    return np.stack([one, two, three], 1) >> np.uint64(48)


def _pieces(text: str) -> Iterator[np.ndarray]:
    """The features of a whole text, a bounded piece at a time; runs continue across pieces."""
    for at in range(0, len(text), PIECE_CHARS):
        piece = text[at : at + PIECE_CHARS + 2].lower()
        piece += " " * max(0, 2 - max(0, len(text) - at - PIECE_CHARS))
        yield hashed_ngrams(np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)).ravel().astype(np.intp)


def term_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features present in a text and their shares of all its n-grams."""
    counts = np.zeros(N_FEATURES, np.int64)
    for features in _pieces(text):
        counts += np.bincount(features, minlength=N_FEATURES)
    present = np.flatnonzero(counts)
    return present, counts[present] / counts.sum()


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs; tasks pass on one row per feature at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(N_FEATURES, np.int64)
        seen = np.zeros(N_FEATURES, bool)
        for batch in batches:
            for text in batch.column("text"):
                seen[:] = False
                for features in _pieces(text.as_py()):
                    seen[features] = True
                found += seen
        present = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(found[present])], ["feature", "n"])

    total = np.zeros(N_FEATURES)
    for feature, n in texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        total[feature] = n
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((N_FEATURES, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    temperature: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        """Mean weight over all n-grams: the same as weighing each feature's share of the text."""
        total, n = self.bias * 0.0, 0
        for features in _pieces(text):
            counts = np.bincount(features, minlength=N_FEATURES)
            total = total + counts @ self.weights
            n += len(features)
        return _softmax((total / n + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    epochs: int = 5,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader with one learning rate per weight; the last feature is the bias."""
    z, n = np.zeros((2, N_FEATURES + 1, n_classes))
    rng = np.random.default_rng(seed)

    def weights(rows) -> np.ndarray:
        shrunk = np.sign(z[rows]) * l1 - z[rows]
        return np.where(np.abs(z[rows]) > l1, shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            features, values, label = examples[i]
            rows, x = np.append(features, N_FEATURES), np.append(values, 1.0)
            w = weights(rows)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squared = n[rows] + gradient**2
            z[rows] += gradient - (np.sqrt(squared) - np.sqrt(n[rows])) / alpha * w
            n[rows] = squared
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which held-out labels are likeliest, on a fine grid from 0.02 to 50."""
    grid = np.geomspace(0.02, 50, 400)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(labelled: DataFrame, sample_size: int = 6000, scale: float = 100.0) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; a fifth of the sample only sets the temperature."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("doc_id", "text", "lang")
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([])
    languages = sorted(counts)
    frequency = document_frequencies(usable)
    idf = np.log((1 + sum(counts.values())) / (1 + frequency)) + 1

    shares = [(name, i, sample_size / len(languages) / counts[name]) for i, name in enumerate(languages)]
    table = with_small_side(labelled.sparkSession.createDataFrame(shares, "lang string, label int, share double"), len(shares))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, label in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "label")), strict=True):
                present, values = term_frequencies(text)
                columns = [[doc_id], [present.astype(np.int32).tobytes()], [values.astype(np.float32).tobytes()], [label]]
                types = [pa.int64(), pa.binary(), pa.binary(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "features", "tf", "label"])

    chosen = usable.join(table, "lang").where(draw < F.col("share")).select("doc_id", "text", "label")
    rows = sorted(chosen.mapInArrow(features, "doc_id long, features binary, tf binary, label int").collect())
    examples = []
    for _, present, tf, label in rows:
        present = np.frombuffer(present, np.int32)
        examples.append((present, np.frombuffer(tf, np.float32) * idf[present] * scale, label))
    held, kept = examples[::5], [x for i, x in enumerate(examples) if i % 5]
    weights, bias = train(kept or held, len(languages))
    logits = np.array([values @ weights[present] + bias for present, values, _ in held])
    temperature = fit_temperature(logits, np.array([x[2] for x in held])) if held else 1.0
    return LanguageModel(languages, weights * (idf * scale)[:, None], bias, temperature)


def predict_languages(docs: DataFrame, model: LanguageModel, *passed: Column) -> DataFrame:
    """``doc_id``, further ``passed`` columns, ``lang_pred`` and ``score`` for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text"):
                found = model.probabilities(text.as_py()) if text.is_valid and model.languages else None
                names.append("und" if found is None else model.languages[int(found.argmax())])
                scores.append(0.0 if found is None else float(found.max()))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(names, pa.string()), pa.array(scores)], [*rest.schema.names, "lang_pred", "score"])

    texts = docs.select("doc_id", *passed, F.when(F.col("text").rlike(LETTER), F.col("text")).alias("text"))
    schema = ", ".join(f"`{c}` {t}" for c, t in texts.dtypes if c != "text")
    return texts.mapInArrow(predict, schema + ", lang_pred string, score double")


def identify_languages(docs: DataFrame, sample_size: int = 6000) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict all, marking the fourth quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out), sample_size)
    return predict_languages(docs, model, held_out.alias("held_out"))
