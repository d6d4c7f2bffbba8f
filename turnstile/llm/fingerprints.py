"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by how often they occur. For each of its samples, every word gets
two gamma variates and a uniform one that depend on the word alone, and the word with the smallest
derived value is drawn. Two texts draw the same word and weight with a probability equal to their
generalised Jaccard similarity, the sum of smaller weights over the sum of larger ones, so the share
of equal samples estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .words import WordHasher, Words, mix, text_blocks

ship_by_value(__name__)

SAMPLES = 112
# Distinct weighted words, or words of texts, whose samples are worked on at once.
ROWS = 16_384


class WeightedSampler:
    """Signatures of ``samples`` 16-bit values; the same for equal texts in every process."""

    def __init__(self, samples: int = SAMPLES):
        self.hasher = WordHasher()
        self.seeds = mix(np.arange(1, 3 * samples + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)).reshape(3, samples)

    def _values(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """ln a for each weighted word and sample: the smallest one is drawn."""
        def uniforms(k: int) -> tuple[np.ndarray, np.ndarray]:
            bits = mix(terms[:, None] ^ self.seeds[k])
            scale = np.float32(2.0 ** -32)
            high, low = (bits >> np.uint64(32)).astype(np.float32), bits.astype(np.uint32).astype(np.float32)
            return (high + np.float32(0.5)) * scale, (low + np.float32(0.5)) * scale

        u1, u2 = uniforms(0)
        r = -np.log(u1 * u2)
        u1, u2 = uniforms(1)
        log_c = np.log(-np.log(u1 * u2))
        beta, _ = uniforms(2)
        t = np.floor(np.log(weights.astype(np.float32))[:, None] / r + beta)
        return log_c - r * (t - beta + 1)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """One row of samples for each text. Texts without words share a row of zeros."""
        words: Words = self.hasher.split(texts)
        sizes = np.diff(words.bounds)
        text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        order = np.lexsort((words.hashes, text))
        terms, text = words.hashes[order], text[order]
        first = np.ones(len(terms), bool)
        first[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(first)
        terms, text, weights = terms[at], text[at].astype(np.int64), np.diff(np.append(at, len(first)))
        _, keep, which = np.unique(mix(terms + weights.astype(np.uint64)), return_index=True, return_inverse=True)
        table = np.empty((len(keep), self.seeds.shape[1]), np.float32)
        for i in range(0, len(keep), ROWS):
            table[i:i + ROWS] = self._values(terms[keep[i:i + ROWS]], weights[keep[i:i + ROWS]])
        lowest = np.full((len(sizes), self.seeds.shape[1]), np.inf, np.float32)
        for i in range(0, len(which), ROWS):
            own = text[i:i + ROWS]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            least = np.minimum.reduceat(table[which[i:i + ROWS]], starts, axis=0)
            lowest[own[starts]] = np.minimum(lowest[own[starts]], least)
        drawn = mix(lowest.view(np.uint32).astype(np.uint64))
        return np.where(np.isinf(lowest), 0, drawn & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=1)


def fingerprint_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint``, the samples of every whole text as hexadecimal digits.

    A null text counts as empty; all texts without words have one fingerprint. Repeated rows have
    equal fingerprints and further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                rows = [row.tobytes().hex() for row in sampler.signatures(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(rows)], [key, "fingerprint"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint string"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, schema)


def with_successors(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole texts in ascending ``key`` order, dealt into ranges of equal size, one to a partition.

    Each range ends with a guest (``guest`` true): a copy of the first row of the next range that
    has rows, and after the last range of the very first row. So every row but a guest is followed
    by its successor within its partition, and the texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("order"),
                       F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)]
    bounds = docs.select(F.col("order").cast("double")).approxQuantile("order", shares, 0.1 / parts) if shares else []
    splits = [float("-inf"), *(sorted(set(bounds)) or [0.0]), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="part").transform(
        docs.withColumn("at", F.col("order").cast("double"))).withColumn("part", F.col("part").cast("int")).drop("at")
    # One row for each partition at most.
    firsts = sorted((r["part"], r["first"]) for r in dealt.groupBy("part").agg(F.min("order").alias("first")).collect())
    hosts = [(first, firsts[i - 1][0], i == 0) for i, (_, first) in enumerate(firsts)]
    guests = spark.createDataFrame(hosts, "order long, host int, wraps boolean")
    seat = lambda part, guest: F.struct(part.alias("part"), guest.alias("guest"))
    own, other = seat(F.col("part"), F.lit(False)), seat(F.col("host"), F.lit(True))
    return (dealt.join(F.broadcast(guests), "order", "left")
            .withColumn("seat", F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, other))))
            .select("seat.part", "seat.guest", "order", "id", "text")
            .repartitionById(len(splits) - 1, F.col("part")).sortWithinPartitions("guest", "order", "text"))


def edited(text: str, successor: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``successor``."""
    half = len(text) // 2
    return text[:len(text) - half] + successor[:half]


def compare_with_successors(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, with their likenesses.

    The edited copy has its second half replaced by the beginning of the next text in ascending
    ``key`` order (the first follows the last), which measures how far a fingerprint tells a half
    rewritten document from an unrelated one. Rows of equal keys follow each other by text, null
    keys come first, a null text counts as empty, and further columns are ignored.
    """
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(sampler: WeightedSampler, ids: list, texts: list[str]) -> pa.RecordBatch:
        """All texts but the last, which is there as a successor only."""
        n = len(texts) - 1
        copies = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        own = sampler.signatures(pa.array([*texts, *copies], pa.large_string()))
        plain, changed = own[:n + 1], own[n + 1:]
        return pa.RecordBatch.from_arrays([
            pa.array(ids[:n], pa.int64()), pa.array([len(t) for t in texts[:n]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in copies]),
            pa.array([row.tobytes().hex() for row in plain[:n]]), pa.array([row.tobytes().hex() for row in changed]),
            pa.array(likeness(plain[:n], changed)), pa.array(likeness(plain[:n], plain[1:]))], [key, *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        ids, texts, ended = [], [], False  # at most the last row of the block before
        for batch in batches:
            guests = np.flatnonzero(batch.column(0).to_numpy(zero_copy_only=False))
            batch = batch.slice(0, 0 if ended else guests[0] + 1 if len(guests) else len(batch))
            ended = ended or len(guests) > 0
            for at, block in text_blocks(batch.column(2)):
                ids += batch.column(1).slice(at, len(block)).to_pylist()
                texts += block.to_pylist()
                if len(texts) > 1:
                    yield compare(sampler, ids, texts)
                ids, texts = ids[-1:], texts[-1:]

    ordered = with_successors(docs, key, text).select("guest", F.col("id").cast("long"), "text")
    schema = f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(run, schema)
