"""Phrases whose words occur together more often than apart.

Every word of a text begins a suffix, cut after ``WORDS`` words. Equal suffixes of a stretch of text are
counted at once, then all suffixes of the corpus are routed by their leading words, so that equal ones
meet in one task. There a multikey quicksort splits them three ways at their first word, the equal ones
at their second, and so on to the full depth: the size of a partition that is still equal then is the
count of its phrase. A partition too small to hold a frequent phrase is abandoned, whatever its depth.
Suffixes are routed at each depth for itself, and by all their words, so no common word or pair gathers
its suffixes in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .staging import staged
from .words import WordHasher, mix, text_blocks, text_buffers

ship_by_value(__name__)

WORDS = 3
# Characters that end a piece of text; no phrase reaches over one.
BREAKS = b".,;:!?\n\v\f\r"
# Bytes of text counted at once, and bytes whose suffixes meet in one task.
STRETCH = SHARE = 4 << 20
# Partitions of up to this many suffixes are sorted at once.
SMALL = 4096
COUNTED = "lang string, depth int, w1 long, w2 long, w3 long, n long, word string"


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, the place of one of each, and how many there are."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[first], order[first], np.diff(np.append(first, len(keys)))


def stretch_suffixes(hasher: WordHasher, texts: pa.Array, shares: int) -> Iterator[dict]:
    """Distinct suffixes of each depth in ``texts`` with their counts, by the share they are routed to."""
    offsets, data = text_buffers(texts)
    data = data[offsets[0]:offsets[-1]]
    words = hasher.split(texts)
    if not len(words.hashes):
        return
    breaks = np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(BREAKS, np.uint8)), dtype=np.int32)))
    goes_on = np.append(breaks[words.ends[:-1]] == breaks[words.starts[1:]], False)
    ends = words.bounds[1:]
    goes_on[ends[ends > 0] - 1] = False
    at, keys = np.arange(len(words.hashes)), words.hashes
    for depth in range(1, WORDS + 1):
        if depth > 1:
            more = goes_on[at + depth - 2]
            at = at[more]
            keys = mix(keys[more] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[at + depth - 1])
        distinct, one, counts = equal_runs(keys)
        share = ((distinct >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
        bounds = np.searchsorted(share, np.arange(shares + 1))
        one = at[one]
        # Equal first words side by side take less room on the way.
        order = np.argsort(share.astype(np.uint64) << np.uint64(40) | words.hashes[one] >> np.uint64(24))
        one, counts = one[order], counts[order]
        for k in np.flatnonzero(np.diff(bounds)):
            here = slice(bounds[k], bounds[k + 1])
            columns = [words.hashes[one[here] + i].view(np.int64) if i < depth else None for i in range(WORDS)]
            names = [data[words.starts[i]:words.ends[i]].tobytes().lower().decode() for i in one[here]] if depth == 1 else None
            yield {"share": int(k), "depth": depth, **{f"w{i + 1}": c for i, c in enumerate(columns)}, "n": counts[here], "word": names}


def suffixes(docs: DataFrame, shares: int) -> DataFrame:
    """Distinct suffixes of stretches of text, in lists of those of one language, depth and share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        hasher.space[list(BREAKS)] = True
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column(1).filter(pa.array(langs.indices.to_numpy() == code))
                for _, texts in text_blocks(own, STRETCH):
                    rows = ({"lang": lang, **row} for row in stretch_suffixes(hasher, texts, shares))
                    while some := list(islice(rows, 50)):
                        yield pa.RecordBatch.from_pylist(some, schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("lang", pa.string()), ("share", pa.int64()), ("depth", pa.int32()), ("w1", longs), ("w2", longs), ("w3", longs),
                        ("n", longs), ("word", pa.list_(pa.string()))])
    lists = ", ".join(f"{c} array<long>" for c in ("w1", "w2", "w3", "n"))
    return docs.mapInArrow(run, f"lang string, share long, depth int, {lists}, word array<string>")


def frequent_phrases(words: list[np.ndarray], counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each phrase that occurs ``least`` times or more, and how often it does.

    ``words`` holds the first, second and further words of all suffixes, ``counts`` how often each
    suffix occurs."""
    places, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    parts = [(np.arange(len(counts)), 0)]
    while parts:
        at, depth = parts.pop()
        total = counts[at].sum()
        if total < least:
            continue
        if depth == len(words):
            places.append(at[:1])
            totals.append(np.array([total]))
            continue
        if len(at) <= SMALL:
            rest = [w[at] for w in words[depth:]]
            order = np.lexsort(rest[::-1])
            new = np.zeros(len(at), bool)
            new[0] = True
            for w in rest:
                new[1:] |= w[order[1:]] != w[order[:-1]]
            first = np.flatnonzero(new)
            sums = np.add.reduceat(counts[at[order]], first)
            places.append(at[order[first[sums >= least]]])
            totals.append(sums[sums >= least])
            continue
        keys = words[depth][at]
        pivot = keys[len(keys) // 2]
        low, high = keys < pivot, keys > pivot
        parts += [(at[low], depth), (at[~(low | high)], depth + 1), (at[high], depth)]
    return np.concatenate(places), np.concatenate(totals)


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Words and phrases that occur ``least`` times or more in a language, as hashes of their words,
    and with depth 0 the number of all words. ``docs`` has the columns lang and text."""

    def run(group: pa.Table) -> pa.Table:
        out = {"lang": [], "depth": [], "w1": [], "w2": [], "w3": [], "n": [], "word": []}
        lang = group["lang"][0].as_py()
        flat = lambda rows, name: rows[name].combine_chunks().flatten()
        for depth in range(1, WORDS + 1):
            rows = group.filter(pa.array(group["depth"].to_numpy() == depth))
            if not len(rows):
                continue
            words = [flat(rows, f"w{i + 1}").to_numpy() for i in range(depth)]
            counts = flat(rows, "n").to_numpy()
            at, totals = frequent_phrases(words, counts, least)
            none = [None] * len(at)
            found = {"lang": [lang] * len(at), "depth": [depth] * len(at), "n": totals.tolist(),
                     "word": flat(rows, "word").take(pa.array(at)).to_pylist() if depth == 1 else none}
            found |= {f"w{i + 1}": words[i][at].tolist() if i < depth else none for i in range(WORDS)}
            if depth == 1:
                found = {k: v + [{"lang": lang, "depth": 0, "n": int(counts.sum())}.get(k)] for k, v in found.items()}
            for k, v in found.items():
                out[k] += v
        return pa.table(out, schema=schema)

    schema = pa.schema([("lang", pa.string()), ("depth", pa.int32()), ("w1", pa.int64()), ("w2", pa.int64()), ("w3", pa.int64()),
                        ("n", pa.int64()), ("word", pa.string())])
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return suffixes(docs, 1 + size // SHARE).groupBy("lang", "share").applyInArrow(run, COUNTED)


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """One million times the share that a phrase has of each of its two parts, multiplied; exact."""
    wide = lambda c: c.cast("decimal(18,0)")
    return F.call_function("div", (wide(a) * wide(a)).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def mine_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang``, ``rank``, ``phrase``, ``a``
    (its count), ``l`` and ``r`` (the counts of its two parts), ``n`` (all words of the language), ``score``.

    Texts are cut at punctuation and line ends, with A-Z in lower case. A phrase counts from ``least``
    occurrences. It is cut where ``a * a / (l * r)`` is lowest, at the first such place, and left out if
    a longer phrase that contains it makes up half of its occurrences. Ties are ordered by count, then
    by the bytes of the phrase. Rows without a language count as ``und``; a null text has no words;
    repeated rows count one by one, and further columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    found = staged(count_phrases(texts, least), "phrase-counts")
    of = lambda depth, *names: found.where(F.col("depth") == depth).select("lang", *(F.col(c).alias(n) for c, n in zip(("w1", "w2", "w3")[:depth], names, strict=True)), "n")
    one = lambda w, n, word: found.where("depth = 1").select("lang", F.col("w1").alias(w), F.col("n").alias(n), F.col("word").alias(word))
    pair = lambda a, b, n: of(2, a, b).withColumnRenamed("n", n)
    three = of(3, "w1", "w2", "w3").withColumnRenamed("n", "a")
    longer = (three.select("lang", "w1", "w2", "a").unionByName(three.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
              .groupBy("lang", "w1", "w2").agg(F.max("a").alias("within")))
    two = (pair("w1", "w2", "a").join(longer, ["lang", "w1", "w2"], "left").where("within IS NULL OR 100 * within < 50 * a")
           .join(one("w1", "l", "first"), ["lang", "w1"]).join(one("w2", "r", "second"), ["lang", "w2"])
           .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), F.lit(1).alias("k"), "l", "r").alias("cut")))
    cut = lambda k, left, right: F.struct(cut_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    three = (three.join(one("w1", "l1", "first"), ["lang", "w1"]).join(one("w2", "n2", "second"), ["lang", "w2"]).join(one("w3", "r2", "third"), ["lang", "w3"])
             .join(pair("w2", "w3", "r1"), ["lang", "w2", "w3"]).join(pair("w1", "w2", "l2"), ["lang", "w1", "w2"])
             .select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.least(cut(1, "l1", "r1"), cut(2, "l2", "r2")).alias("cut")))
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    every = Window.partitionBy("lang").orderBy(*best)
    # No phrase below the limit within a 256th of its language can be above it in the whole.
    ranked = (two.unionByName(three).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(every).cast("long")).where(F.col("rank") <= top))
    words = found.where("depth = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
