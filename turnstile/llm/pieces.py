"""SentencePiece encoding and decoding.

The pieces of a BPE model with whitespace markers never reach across the marker of a following
word, so a text is a sequence of marked words that can be segmented one by one. Every distinct
marked word is segmented once into a table of pieces, and the ids of a text are joined back from
that table by position. Each task keeps its own table of bounded size: a table of all words of a
corpus has no size bound, and joining it would shuffle a row for every word of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from .words import text_blocks

ship_by_value(__name__)

MARKER = "▁"
# A marked word: its markers and the characters up to the next marker; or the markers at the end.
MARKED_WORD = re.compile("[ ▁]+[^ ▁]+|[ ▁]+$")
MAX_WORDS = 400_000


class PieceTable:
    """Distinct marked words and their piece ids, at most about ``max_words`` at a time."""

    def __init__(self, processor, max_words: int = MAX_WORDS):
        if any(MARKER in processor.id_to_piece(i).lstrip(MARKER) for i in range(processor.get_piece_size())):
            raise ValueError("the model has pieces that cross whitespace markers")
        self.processor, self.max_words = processor, max_words
        self._clear()

    def _clear(self) -> None:
        """Start again with the lone marker, which is what follows a space at the end of a text."""
        self.rows = {"": 0}
        self.pieces = np.array([self.processor.piece_to_id(MARKER)], np.int32)
        self.bounds = np.array([0, 1], np.int64)

    def _add(self, words: list[str]) -> None:
        ids = self.processor.encode(words, num_threads=1)
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))
        self.pieces = np.concatenate([self.pieces, np.fromiter((i for x in ids for i in x), np.int32)])
        ends = self.bounds[-1] + np.cumsum([len(x) for x in ids])
        self.bounds = np.concatenate([self.bounds, ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the bounds of each text's ids in it."""
        if len(self.rows) > self.max_words:
            self._clear()
        split = [marked_words(text) for text in texts]
        if new := list({word for words in split for word in words} - self.rows.keys()):
            self._add(new)
        row = self.rows.__getitem__
        rows = np.fromiter((r for words in split for r in map(row, words)), np.int64)
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        source = np.arange(ends[-1]) + np.repeat(self.bounds[rows] - ends[:-1], sizes)
        return self.pieces[source], ends[np.cumsum([0, *map(len, split)])]


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker, which encoding puts back."""
    if not text:
        return []
    if MARKER not in text and text[0] != " " and "  " not in text:
        return text.split(" ")
    return [word[1:].replace(MARKER, " ") for word in MARKED_WORD.findall(f" {text}")]


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the piece ids of every whole text, without begin or end ids.

    A null or empty text has no ids. Repeated rows and null keys are encoded like any other row;
    further columns are ignored. The model file is read here and sent along with the job.
    """
    model = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(_processor(model))
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                ids, bounds = table.encode([t or "" for t in texts.to_pylist()])
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), column], [key, "ids"])

    schema = T.StructType([docs.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null ids give an empty text."""
    model = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part.column(1).flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(part.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
                texts = processor.decode([ids[i:j] for i, j in zip([0, *ends], ends, strict=False)], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [key, "ids", "decoded"])

    schema = T.StructType([encoded.schema[key], encoded.schema["ids"], T.StructField("decoded", T.StringType())])
    return encoded.select(key, "ids").mapInArrow(run, schema)
