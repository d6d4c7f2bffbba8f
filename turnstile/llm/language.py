"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier over hashed byte trigrams predicts each bit,
and a text gets the language whose codeword its bits fit best, each bit weighted by how reliable its
classifier is for that language. A few wrong bits are corrected that way, and a text whose second
best language is nearly as close is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .samples import labelled_sample
from .words import text_blocks, text_buffers

ship_by_value(__name__)

BUCKETS = 2048
UNKNOWN = "und"


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, a row for each text. A-Z count as a-z
    and all other ASCII characters as one."""
    offsets, data = text_buffers(texts)
    data, bounds = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    letters = np.arange(256, dtype=np.uint32)
    letters[:128] = 0
    letters[97:123] = letters[65:91] = np.arange(1, 27)
    codes = letters[data]
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    if len(codes) > 2:
        whole = codes[:-2] * np.uint32(65599) * np.uint32(65599) + codes[1:-1] * np.uint32(65599) + codes[2:]
        slots = (whole * np.uint32(0x9E3779B1)) >> np.uint32(21)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        inside = (text[:-2] == text[2:]) & (whole > 0)
        counts = np.bincount(text[:-2][inside] * BUCKETS + slots[inside], minlength=counts.size).reshape(counts.shape).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A row of -1 and 1 for each language. Up to five languages get every split into two sets;
    more get the random code, of many drawn, whose closest rows are farthest apart."""
    if languages <= 5:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.array([[1 if s >> row & 1 else -1 for s in splits] for row in range(languages)])
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    drawn = (rng.choice([-1, 1], (languages, bits)) for _ in range(200))
    closest = lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages))
    return max((c for c in drawn if (abs(c.sum(axis=0)) < languages).all()), key=closest)


@dataclass
class LanguageModel:
    """Languages, their codewords, the weights of each language's bits and the linear classifiers."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def losses(self, features: np.ndarray) -> np.ndarray:
        """Weighted loss of each language's codeword, a row for each text."""
        margins = features @ self.weights + self.bias
        each = np.logaddexp(0, -margins[:, None, :] * self.code[None])
        return (each * self.reliability[None]).sum(axis=2)


def fit_bits(features: np.ndarray, bits: np.ndarray, steps: int = 200, rate: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions of all bits (-1 or 1) at once, by gradient steps with Adam."""
    bits = bits.astype(np.float32)
    weights, bias = np.zeros((features.shape[1], bits.shape[1]), np.float32), np.zeros(bits.shape[1], np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, bias)]
    for step in range(1, steps + 1):
        pull = -bits / (1 + np.exp(bits * (features @ weights + bias))) / np.float32(len(features))
        grads = (features.T @ pull + 1e-5 * weights, pull.sum(axis=0))
        for value, grad, (m, v) in zip((weights, bias), grads, moments, strict=True):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad ** 2 - v)
            value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return weights, bias


def train_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    max_rows: int = 4000) -> LanguageModel:
    """Learns from about ``max_rows`` labelled texts, spread over the languages. Rows without text
    or language are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                rows = pa.array([row.tobytes() for row in trigram_features(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), rows], ["lang", "features"])

    chosen = labelled_sample(docs.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang")), "lang", "key", max_rows)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("text IS NOT NULL")
    rows = (texts.join(F.broadcast(chosen.dropDuplicates(["key"])), "key").select("lang", "text")
            .mapInArrow(run, "lang string, features binary").toArrow())
    rows = rows.take(np.argsort(rows["features"].to_pylist(), kind="stable")) if len(rows) else rows
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], *(np.zeros((0, 0)) for _ in range(4)))
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(rows), BUCKETS)
    code, which = codewords(len(languages)), np.array([languages.index(name) for name in names])
    weights, bias = fit_bits(features, code[which])
    right = np.sign(features @ weights + bias) == code[which]
    hits = np.array([right[which == i].mean(axis=0) for i in range(len(languages))])
    return LanguageModel(languages, code, hits / np.maximum(hits.sum(axis=1, keepdims=True), 1e-9), weights, bias)


LETTER = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    return bool(text) and (LETTER.search(text) is not None or any(map(str.isalpha, text)))


PREDICTION = "struct<lang_pred:string,score:double,ambiguous:boolean>"


def predicted_language(text: Column, model: LanguageModel, sure: float = 0.6) -> Column:
    """``lang_pred``, ``score`` and ``ambiguous`` of a whole text, as one struct.

    ``score`` is the share of the best language in the two best fits, so 0.5 means a tie;
    ``ambiguous`` marks scores below ``sure``. A text that is null or has no letter, and any text
    when the model knows no language, is ``und`` with score 0 and not ambiguous. Ties go to the
    first language by name.
    """
    def predict(texts: pa.Array) -> pa.StructArray:
        known = np.array([has_letter(t) for t in texts.to_pylist()], bool) & bool(model.languages)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            losses = model.losses(trigram_features(texts))
            fits = np.exp(8 * (losses.min(axis=1, keepdims=True) - losses))
            scores = np.where(known, 1 / np.sort(fits, axis=1)[:, -2:].sum(axis=1), 0)
            names = np.where(known, np.array(model.languages, object)[losses.argmin(axis=1)], UNKNOWN)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(known & (scores < sure))], ["lang_pred", "score", "ambiguous"])

    @F.arrow_udf(PREDICTION)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            blocks = [predict(texts) for _, texts in text_blocks(batch)]
            yield pa.concat_arrays(blocks) if blocks else predict(batch)

    return predicted(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
                       sure: float = 0.6) -> DataFrame:
    """``key`` and the fields of ``predicted_language`` for every row; further columns are ignored."""
    return docs.select(key, predicted_language(F.col(text), model, sure).alias("found")).select(key, "found.*")


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", sure: float = 0.6) -> DataFrame:
    """``docs`` without the rows whose language is unknown or ambiguous."""
    found = predicted_language(F.col(text), model, sure)
    return (docs.select(F.struct("*").alias("row"), found.alias("found"))
            .where(f"found.lang_pred <> '{UNKNOWN}' AND NOT found.ambiguous").select("row.*"))
