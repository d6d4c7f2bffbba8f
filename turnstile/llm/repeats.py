"""Removal of passages that stand earlier in the corpus.

A passage of ``length`` words always covers a whole block of half as many, wherever it begins, so the
non-overlapping blocks of all texts are an index in which every repeated passage has an anchor. Every
rolling window of a block's length is looked up there. Around each hit, the windows of full length are
compared over the whole corpus, which extends the hit to the maximal exact repeat: the words under all
windows that occur earlier.

Texts are dealt into bundles of a few megabytes. Between bundles only hashes travel, sorted into shares
so that equal ones meet, each at most once for a bundle; a passage on every page is no larger there than
any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .words import WordHasher, mix

ship_by_value(__name__)

# Bytes of text in a bundle, and bytes of text whose hashes meet in one share.
BUNDLE, SHARE = 4 << 20, 16 << 20


def bundle_words(bundle: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The texts of a bundle in key order, their bounds among its words, and the hashes of the words."""
    bundle = bundle.sort_by([("key", "ascending"), ("text", "ascending")])
    words = WordHasher().split(bundle["text"].combine_chunks())
    return bundle, words.bounds, words.hashes


def windows(bounds: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``n`` words inside one text."""
    sizes = np.maximum(np.diff(bounds) - n + 1, 0)
    starts = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(sizes[:-1]))), sizes) + np.arange(sizes.sum())
    base = 0xD1342543DE82EF95  # odd, so its powers have inverses modulo 2^64

    def powers(factor: int) -> np.ndarray:
        steps = np.full(len(hashes) + 1, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(base)[:-1], dtype=np.uint64)))
    return starts, mix((sums[starts + n] - sums[starts]) * powers(pow(base, -1, 1 << 64))[starts])


def share_of(keys: np.ndarray, shares: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)


def short_keys(keys: np.ndarray, shares: int) -> np.ndarray:
    """Share and lower half of each hash; enough for a filter."""
    return (share_of(keys, shares) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)).view(np.int64)


def contained(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def by_share(bundle: int, ordered: np.ndarray, shares: int, **lists: np.ndarray) -> pa.Table:
    """One row for each share of the ``ordered`` hashes, with the lists that go along with them."""
    bounds = np.searchsorted(share_of(ordered, shares), np.arange(shares + 1, dtype=np.uint64)).astype(np.int32)
    return pa.table({"bundle": pa.array([bundle] * shares, pa.int64()), "share": pa.array(range(shares), pa.int64()),
                     **{name: pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)) for name, values in lists.items()}})


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())


def back_to_bundles(group: pa.Table, rows: np.ndarray, keys: np.ndarray) -> pa.Table:
    order = np.argsort(rows, kind="stable")
    bounds = np.searchsorted(rows[order], np.arange(len(group) + 1)).astype(np.int32)
    return pa.table({"bundle": group["bundle"].combine_chunks(), "keys": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[order]))})


def anchor_hits(texts: DataFrame, length: int, shares: int) -> DataFrame:
    """``bundle`` and ``keys``: rolling windows that equal an indexed block at another place."""
    half = (length + 1) // 2

    def probes(bundle: pa.Table) -> pa.Table:
        number = bundle["bundle"][0].as_py()
        _, bounds, hashes = bundle_words(bundle)
        starts, keys = windows(bounds, hashes, half)
        first = np.repeat(bounds[:-1], np.maximum(np.diff(bounds) - half + 1, 0))
        indexed = np.unique(keys[(starts - first) % half == 0])
        keys, counts = np.unique(keys, return_counts=True)
        # 1: an indexed block, 2: more than once in this bundle
        marks = contained(keys, indexed) + 2 * (counts > 1)
        return by_share(number, keys, shares, keys=keys.astype(np.uint32).view(np.int32), marks=marks.astype(np.int8))

    def look_up(group: pa.Table) -> pa.Table:
        share = group["share"][0].as_py()
        keys, rows = flat(group["keys"])
        marks = flat(group["marks"])[0]
        at = np.flatnonzero(contained(keys, np.unique(keys[marks & 1 == 1])))
        _, which, counts = np.unique(keys[at], return_inverse=True, return_counts=True)
        again = counts > 1
        again[which[marks[at] & 2 == 2]] = True
        at = at[again[which]]
        return back_to_bundles(group, rows[at], share << 32 | keys[at].view(np.uint32).astype(np.int64))

    return (texts.groupBy("bundle").applyInArrow(probes, "bundle long, share long, keys array<int>, marks array<tinyint>")
            .groupBy("share").applyInArrow(look_up, "bundle long, keys array<long>"))


def later_windows(texts: DataFrame, hits: DataFrame, length: int, shares: int) -> DataFrame:
    """``bundle`` and ``keys``: windows of full length around the hits that stand earlier in another bundle."""
    half = (length + 1) // 2

    def extend(bundle: pa.Table, hits: pa.Table) -> pa.Table:
        number = bundle["bundle"][0].as_py()
        bundle, bounds, hashes = bundle_words(bundle)
        starts, keys = windows(bounds, hashes, half)
        hit = np.zeros(len(hashes) + 1, np.int64)
        hit[starts + 1] = contained(short_keys(keys, shares), np.sort(flat(hits["keys"])[0]))
        hit = np.cumsum(hit)
        starts, keys = windows(bounds, hashes, length)
        near = hit[starts + length - half + 1] > hit[starts]
        keys, first = np.unique(keys[near], return_index=True)
        document = np.searchsorted(bounds, starts[near][first], "right") - 1
        return by_share(number, keys, shares, keys=keys.view(np.int64), first=bundle["key"].to_numpy()[document])

    def compare(group: pa.Table) -> pa.Table:
        keys, rows = flat(group["keys"])
        order = np.lexsort((group["bundle"].to_numpy()[rows], flat(group["first"])[0], keys))
        later = order[1:][keys[order[1:]] == keys[order[:-1]]]
        return back_to_bundles(group, rows[later], keys[later])

    return (texts.groupBy("bundle").cogroup(hits.groupBy("bundle"))
            .applyInArrow(extend, "bundle long, share long, keys array<long>, first array<long>")
            .groupBy("share").applyInArrow(compare, "bundle long, keys array<long>"))


def kept_texts(texts: pa.Array, bounds: np.ndarray, removed: np.ndarray) -> Iterator[str]:
    for i, text in enumerate(texts):
        words = (text.as_py() or "").encode().split()
        gone = removed[bounds[i]:bounds[i + 1]]
        if gone.any():
            words = [words[k] for k in np.flatnonzero(~gone)]
        yield b" ".join(words).decode()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` for every row of ``docs``: its words, joined by
    single spaces, without those covered by a run of ``length`` words that also starts earlier.

    Earlier means in a row with a smaller ``key``, an integer, or before that place in the same text;
    null keys come last, and texts with one key are ordered by a hash. All runs are judged on the texts
    as given. A null text has no words, repeated rows are repeats of the first, and further columns are
    ignored. Runs are compared by 64-bit hashes.
    """
    spark_long = F.col(key).cast("long")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bundles, shares = 1 + size // BUNDLE, 1 + size // SHARE
    texts = docs.select(F.pmod(F.xxhash64(key, text), F.lit(bundles)).alias("bundle"), F.coalesce(spark_long, F.lit((1 << 63) - 1)).alias("key"),
                        spark_long.isNull().alias("nameless"), F.col(text).cast("string").alias("text"))
    later = later_windows(texts, anchor_hits(texts, length, shares), length, shares)

    def cut(bundle: pa.Table, later: pa.Table) -> pa.Table:
        bundle, bounds, hashes = bundle_words(bundle)
        starts, keys = windows(bounds, hashes, length)
        keys = keys.view(np.int64)
        repeated = np.ones(len(keys), bool)
        repeated[np.unique(keys, return_index=True)[1]] = False
        repeated |= contained(keys, np.sort(flat(later["keys"])[0]))
        edges = np.zeros(len(hashes) + 1, np.int64)
        edges[starts[repeated]] += 1
        edges[starts[repeated] + length] -= 1
        removed = np.cumsum(edges)[:-1] > 0
        total = np.concatenate(([0], np.cumsum(removed)))
        return pa.table({key: pa.array([None if n else k for k, n in zip(bundle["key"].to_pylist(), bundle["nameless"].to_pylist(), strict=True)], pa.int64()),
                         "n_words": np.diff(bounds), "n_removed": total[bounds[1:]] - total[bounds[:-1]],
                         "kept": pa.array(kept_texts(bundle["text"], bounds, removed), pa.string())})

    return texts.groupBy("bundle").cogroup(later.groupBy("bundle")).applyInArrow(cut, f"`{key}` long, n_words long, n_removed long, kept string")
