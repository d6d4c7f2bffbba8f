"""Search for credentials in texts.

One pass of an Aho-Corasick automaton finds the keywords that credentials start with. Regular
expressions are anchored at those hits only, and token formats with an embedded checksum count
when the checksum fits. Long hexadecimal runs have no keyword and are found by their own length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value

ship_by_value(__name__)

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_fits(token: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the characters between the prefix
    and them, as in the access tokens of code hosts and package registries."""
    body, given = token.rpartition(b"_")[2][:-6], token[-6:].decode()
    crc, digits = zlib.crc32(body), ""
    while crc:
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits.rjust(6, "0") == given


class Kind(NamedTuple):
    """A kind of credential: the keywords it starts with (lower case), its pattern from there on,
    and what a match must satisfy."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


def kinds() -> list[Kind]:
    """All kinds in report order; the hexadecimal kind has no keyword."""
    assign = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    return [
        Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), assign, lambda m: len(m[1]) >= 6),
        Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        Kind("hex", (), re.compile(rb"[0-9a-f]{24,}"), lambda m: True),
        Kind("host_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
             lambda m: checksum_fits(m[0])),
        Kind("registry_token", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
             lambda m: checksum_fits(m[0])),
    ]


class Scanner:
    """Finds the spans of all kinds in a text."""

    def __init__(self):
        import ahocorasick

        self.kinds = kinds()
        self.keywords = ahocorasick.Automaton()
        for i, kind in enumerate(self.kinds):
            for word in kind.keywords:
                self.keywords.add_word(word, (i, len(word)))
        self.keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, kind) in code points by start, then kind. Matches of one kind don't overlap."""
        data = text.encode("utf-8", "replace")
        found = [(m.start(), m.end(), i) for i, kind in enumerate(self.kinds) if not kind.keywords
                 for m in kind.pattern.finditer(data) if kind.holds(m)]
        hits = sorted((end + 1 - size, i) for end, (i, size) in self.keywords.iter(data.lower().decode("latin-1")))
        searched = [0] * len(self.kinds)
        for start, i in hits:
            if start >= searched[i] and (m := self.kinds[i].pattern.match(data, start)):
                searched[i] = m.end()
                if self.kinds[i].holds(m):
                    found.append((start, m.end(), i))
        found.sort(key=lambda span: (span[0], span[2]))
        if found and len(data) != len(text):
            at, chars, place = 0, 0, {}
            for byte in sorted({x for span in found for x in span[:2]}):
                chars += len(data[at:byte].decode("utf-8", "replace"))
                at, place[byte] = byte, chars
            found = [(place[start], place[end], i) for start, end, i in found]
        return found


SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, the credentials in every whole text, by start and then kind.

    A null or empty text has none. Every row is scanned by itself, so repeated rows and null keys
    need no care; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        names = [kind.name for kind in scanner.kinds]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = [[{"kind": names[i], "start": start, "end": end} for start, end, i in scanner.spans(value.as_py() or "")]
                    for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [key, "spans"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, spans {SPANS}"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, schema)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``; other columns stay.
    Overlapping spans are masked as one, and a null text stays null."""

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner()
        for texts in batches:
            yield pa.array([masked_text(value.as_py(), scanner, mask) for value in texts], pa.string())

    return docs.withColumn(text, masked(F.col(text)))


def masked_text(text: str | None, scanner: Scanner, mask: str) -> str | None:
    """``text`` with its credentials replaced."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, _ in scanner.spans(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
