"""Quality rules over single texts and over the lines that documents of a host share.

Lines such as menus, notices and footers repeat across the documents of a host. Each line is
normalised (lower case, single spaces) and hashed, documents are counted per host and line, lines
above a limit are taken out, and a document that loses most of its words is rejected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .staging import staged
from .words import WordHasher, Words, mix, shingles, text_blocks

ship_by_value(__name__)

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(words: Words) -> np.ndarray:
    """For each text, the words inside three-word windows that occur twice or more in it."""
    windows, bounds = shingles(words, 3)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, which, counts = np.unique(mix(windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                 return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[which] > 1)
    at = words.bounds[text[at]] + at - bounds[text[at]]
    inside = np.zeros(len(words.hashes) + 1, np.int64)
    for k in range(3):
        inside[at + k] = 1
    covered = np.concatenate(([0], np.cumsum(inside)))
    return covered[words.bounds[1:]] - covered[words.bounds[:-1]]


def plain_line(words: list[bytes]) -> bytes:
    """A line in lower case with single spaces, from its words."""
    return b" ".join(words).decode("utf-8").lower().encode()


def line_facts(text: str) -> tuple[int, int, int, list[int], list[int]]:
    """Code points in words, symbols, repeated lines, and the hash and words of each distinct
    normalised line."""
    data = text.encode("utf-8", "replace")
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    seen, repeated, lines = set(), 0, {}
    for line in data.split(b"\n"):
        words = line.split()
        if not words:
            continue
        repeated += line in seen
        seen.add(line)
        key = int.from_bytes(hashlib.blake2b(plain_line(words), digest_size=8).digest(), "little", signed=True)
        lines[key] = lines.get(key, 0) + len(words)
    return len(text) - spaces, symbols, repeated, list(lines), list(lines.values())


def without_lines(text: str, doomed: set[int]) -> str:
    """``text`` without every line whose place among its distinct normalised lines is in ``doomed``.
    Lines without words stay."""
    places, left = {}, []
    for line in text.split("\n"):
        words = line.encode("utf-8", "replace").split()
        if not words or places.setdefault(plain_line(words), len(places)) not in doomed:
            left.append(line)
    return "\n".join(left)


def row_ref(key: str, host: str, text: str) -> F.Column:
    """A hash that finds a row again; the same for repeated rows."""
    return F.xxhash64(key, host, F.col(host).isNull(), text)


def text_facts(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """Facts of every whole text with its distinct normalised lines and the row's ``ref``; null counts
    as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at, texts in text_blocks(batch.column(2)):
                words = hasher.split(texts)
                facts = [line_facts(t or "") for t in texts.to_pylist()]
                chars, symbols, repeated, lines, sizes = zip(*facts, strict=True)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).slice(at, len(texts)) for i in (0, 1)),
                    pa.array(np.diff(words.bounds)), pa.array(chars, pa.int64()), pa.array(symbols, pa.int64()),
                    pa.array(repeated, pa.int64()), pa.array(repeated_window_words(words)),
                    pa.array(lines, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64())),
                    batch.column(3).slice(at, len(texts))],
                    [key, "host", *FACTS, "lines", "line_words", "ref"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, host string, {', '.join(f'{f} long' for f in FACTS)}, lines array<long>, line_words array<long>, ref long"
    return docs.select(key, F.col(host).cast("string").alias("host"), F.col(text).cast("string"),
                       row_ref(key, host, text).alias("ref")).mapInArrow(run, schema)


def base_failed() -> F.Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged_rows(docs: DataFrame, key: str, host: str, text: str, max_documents: int, min_left: float) -> DataFrame:
    """The columns of ``judge_documents`` with ``ref`` and ``doomed``, the places of the removed lines
    among the distinct lines of the text."""
    facts = staged(text_facts(docs, key, host, text).withColumn("row", F.monotonically_increasing_id()), "line-facts")
    # Rows without a key are documents of their own.
    document = F.xxhash64(key, F.when(F.col(key).isNull(), F.col("row")), F.col(key).isNull())
    lines = (facts.select("row", document.alias("document"), "host", F.posexplode(F.arrays_zip("lines", "line_words")).alias("place", "line"))
             .select("row", "document", "place", F.xxhash64("host", "line.lines").alias("line"), F.col("line.line_words").alias("words")))
    # Only lines on enough rows can be on enough documents. Their rows are stored, so that one very
    # common line is counted in many tasks.
    common = lines.groupBy("line").agg(F.count("*").alias("rows")).where(F.col("rows") > max_documents)
    held = staged(lines.join(common.select("line"), "line"), "common-lines")
    frequent = (held.select("line", "document").distinct().groupBy("line").agg(F.count("*").alias("documents"))
                .where(F.col("documents") > max_documents))
    removed = (held.join(frequent.select("line"), "line").groupBy("row")
               .agg(F.sum("words").alias("removed_words"), F.collect_list("place").alias("doomed")))
    left = F.col("n_words") - F.col("removed_words")
    return (facts.drop("lines", "line_words").join(removed, "row", "left").drop("row")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words"))))


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                    max_documents: int = 20, min_left: float = 0.5) -> DataFrame:
    """Verdict of the quality rules on every row of ``docs``.

    ``removed_words`` counts the words on lines that more than ``max_documents`` documents of the
    same host hold. ``kept`` is false for documents that fail the base rules or keep less than
    ``min_left`` of their words. Rows without a host share one host; a null text has no words and
    fails; rows with one key count as one document, each row without a key as one of its own; further
    columns are ignored.
    """
    return judged_rows(docs, key, host, text, max_documents, min_left).drop("ref", "doomed")


def remove_shared_lines(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                        max_documents: int = 20, min_left: float = 0.5, verdict: str = "verdict") -> DataFrame:
    """Every row of ``docs`` with its columns, its whole text without the lines that ``judge_documents``
    counts as removed, and that function's columns as the struct ``verdict``.

    The rows where ``verdict.kept`` is true are the cleaned corpus. All other lines stay as they are,
    and so does a null text.
    """

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, doomed in batches:
            yield pa.array([None if d is None else without_lines(t.as_py(), set(d)) for t, d in zip(texts, doomed.to_pylist(), strict=True)],
                           pa.string())

    judged = judged_rows(docs, key, host, text, max_documents, min_left)
    facts = F.struct(*(c for c in judged.columns if c not in ("ref", "doomed")))
    found = judged.select("ref", facts.alias("verdict"), "doomed").dropDuplicates(["ref"])
    # Only texts that lose lines are sent to Python.
    whole = F.col(f"row.`{text}`").cast("string")
    changed = cleaned(F.when(F.col("doomed").isNotNull(), whole), F.col("doomed"))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns} | {text: F.coalesce(changed, whole), verdict: F.col("verdict")}
    return (docs.select(F.struct("*").alias("row"), row_ref(key, host, text).alias("ref")).join(found, "ref", "left")
            .select(*(value.alias(name) for name, value in columns.items())))
