"""Quality classifier with attention-based multiple-instance learning.

Labels belong to documents, but what makes a document bad may fill only part of it. Every passage is
encoded on its own, a gated attention learned from the document labels weights the passages, and the
weighted mean of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .samples import labelled_sample
from .words import WordHasher, text_blocks, text_buffers

ship_by_value(__name__)

PASSAGE = 64  # words
# Characters count by class: other, space, line feed, lower, upper, digit, the listed marks one by
# one, and bytes beyond ASCII.
MARKS = b".,!|#$%&*<>"
CLASSES = 7 + len(MARKS)
FEATURES = CLASSES * CLASSES + 2


def character_classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[32, 9, 11, 12, 13]], table[10] = 1, 2
    table[97:123], table[65:91], table[48:58], table[128:] = 3, 4, 5, 6
    table[list(MARKS)] = np.arange(7, CLASSES)
    return table


def passage_features(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage of ``PASSAGE`` words, and the bounds of each text's rows.

    A row holds the square roots of the shares of neighbouring character classes, the share of
    distinct words and how full the passage is. A text without words has one row of zeros.
    """
    offsets, data = text_buffers(texts)
    data = data[offsets[0]:offsets[-1]]
    words = hasher.split(texts)
    counts = np.diff(words.bounds)
    passages = np.maximum(1, -(-counts // PASSAGE))
    bounds = np.concatenate(([0], np.cumsum(passages)))
    rows = np.zeros((bounds[-1], FEATURES), np.float32)
    if not len(words.hashes):
        return rows, bounds
    text = np.repeat(np.arange(len(counts)), counts)
    own = bounds[text] + (np.arange(len(text)) - words.bounds[text]) // PASSAGE
    first = np.flatnonzero(np.diff(own, prepend=-1))
    last = np.append(first[1:], len(own)) - 1
    ends = words.ends[last]
    classes = character_classes()[data]
    pairs = classes[:-1] * CLASSES + classes[1:]
    sizes = np.maximum(ends - words.starts[first] - 1, 0)
    before = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) + np.repeat(words.starts[first] - before, sizes)
    found = np.bincount(np.repeat(np.arange(len(first)), sizes) * CLASSES ** 2 + pairs[place],
                        minlength=len(first) * CLASSES ** 2).reshape(len(first), -1)
    order = np.lexsort((words.hashes, own))
    fresh = np.ones(len(own), bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (own[order][1:] != own[order][:-1])
    held = last - first + 1
    rows[own[first], :-2] = np.sqrt(found / np.maximum(sizes, 1)[:, None])
    rows[own[first], -2] = np.add.reduceat(fresh, first) / held
    rows[own[first], -1] = held / PASSAGE
    return rows, bounds


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Encoder, gated attention and scorer, in the order of ``forward``."""

    parameters: list[np.ndarray]

    @classmethod
    def fresh(cls, width: int = 32, gates: int = 16, seed: int = 5) -> QualityModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls([draw(FEATURES, width), np.zeros(width, np.float32), draw(width, gates), draw(width, gates),
                    draw(gates), draw(width), np.zeros(1, np.float32)])

    def forward(self, rows: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        encode, shift, content, gate, attend, score, bias = self.parameters
        codes = np.maximum(rows @ encode + shift, 0)
        tanh, open_ = np.tanh(codes @ content), sigmoid(codes @ gate)
        raw = (tanh * open_) @ attend
        sizes = np.diff(bounds)
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, bounds[:-1]), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, bounds[:-1]), sizes)
        pooled = np.add.reduceat(attention[:, None] * codes, bounds[:-1])
        return {"codes": codes, "tanh": tanh, "open": open_, "attention": attention, "pooled": pooled,
                "score": sigmoid(pooled @ score + bias)}

    def gradients(self, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss."""
        encode, shift, content, gate, attend, score, _ = self.parameters
        f, sizes = self.forward(rows, bounds), np.diff(bounds)
        wrong = ((f["score"] - labels) / len(labels)).astype(np.float32)
        pooled = np.repeat(wrong[:, None] * score, sizes, axis=0)
        pull = (f["codes"] * pooled).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["attention"] * pull, bounds[:-1]), sizes)
        raw = (f["attention"] * (pull - mean))[:, None]
        to_tanh = raw * attend * f["open"] * (1 - f["tanh"] ** 2)
        to_gate = raw * attend * f["tanh"] * f["open"] * (1 - f["open"])
        codes = f["attention"][:, None] * pooled + to_tanh @ content.T + to_gate @ gate.T
        codes = codes * (f["codes"] > 0)
        return [rows.T @ codes, codes.sum(axis=0), f["codes"].T @ to_tanh, f["codes"].T @ to_gate,
                (f["tanh"] * f["open"] * raw).sum(axis=0), f["pooled"].T @ wrong, wrong.sum(keepdims=True)]

    def fit(self, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.01) -> None:
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.parameters]
        for step in range(1, steps + 1):
            for value, grad, (m, v) in zip(self.parameters, self.gradients(rows, bounds, labels), moments, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad ** 2 - v)
                value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  max_rows: int = 3000, max_passages: int = 200) -> QualityModel:
    """Learns from about ``max_rows`` rows of ``labels`` (``key`` and a 0 or 1 in ``label``), as many
    of either value as there are, and their texts. Of a text with more than ``max_passages`` passages
    as many are learned from, evenly spread. Without labelled texts every score is 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                rows, bounds = passage_features(texts, hasher)
                spread = lambda a, b: np.linspace(a, b - 1, min(b - a, max_passages)).astype(int)
                parts = [rows[spread(a, b)].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(parts, pa.binary())], ["label", "rows"])

    chosen = labelled_sample(labels.select(key, F.col(label).cast("int").alias("label")), "label", key, max_rows)
    bags = (docs.select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), key).select("label", "text")
            .mapInArrow(run, "label int, rows binary").toArrow())
    model = QualityModel.fresh()
    if not len(bags):
        model.parameters = [np.zeros_like(p) for p in model.parameters]
        return model
    bags = sorted(zip(bags["rows"].to_pylist(), bags["label"].to_pylist(), strict=True))
    rows = np.frombuffer(b"".join(r for r, _ in bags), np.float32).reshape(-1, FEATURES)
    bounds = np.cumsum([0, *(len(r) // (4 * FEATURES) for r, _ in bags)])
    model.fit(rows, bounds, np.array([y for _, y in bags], np.float32))
    return model


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1, higher for better texts), and ``attention``, the largest weight of
    one passage, for every row, from its whole text. A null text counts as empty; a text without
    words is scored as one empty passage; further columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                rows, bounds = passage_features(texts, hasher)
                f = model.forward(rows, bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array(f["score"].astype(np.float64)),
                    pa.array(np.maximum.reduceat(f["attention"], bounds[:-1]).astype(np.float64))], [key, "score", "attention"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, score double, attention double"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, schema)
