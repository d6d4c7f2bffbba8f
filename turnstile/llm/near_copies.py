"""Similarity join of texts by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class, which is joined once. A global order ranks all
shingles; the prefix of a set under it is its first shingle. Candidates must share their prefixes
under ``ORDERS`` different orders at once, so the filters are intersected before any two sets are
compared, and as many independent groups of orders are tried as it takes for a linked pair to pass
at least one with a probability above 1 - ``MISS``. Candidates are then compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .components import connected_components
from .staging import staged
from .words import WordHasher, mix, shingles, text_blocks

ship_by_value(__name__)

ORDERS = 4
MISS = 1e-7
# Sets of one candidate group that meet in one comparison; larger groups are split into blocks.
BLOCK = 256


def order_groups(threshold: float) -> int:
    """Groups of orders after which a pair at the threshold is missed with probability MISS."""
    return max(1, math.ceil(math.log(MISS) / math.log1p(-min(threshold, 0.999) ** ORDERS)))


def prefix_keys(runs: np.ndarray, starts: np.ndarray, groups: int) -> np.ndarray:
    """One row for each set, given the start of each in ``runs``, with its prefix key in each group of
    orders. No set may be empty."""
    factors = mix(np.arange(1, groups * ORDERS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
    keys = np.zeros((len(starts), groups), np.uint64)
    for k, factor in enumerate(factors if len(starts) else ()):
        first = np.minimum.reduceat(runs * factor, starts)
        keys[:, k // ORDERS] = mix(keys[:, k // ORDERS] * np.uint64(0x9E3779B97F4A7C15) + first + np.uint64(k))
    return keys.view(np.int64)


def shingle_sets(docs: DataFrame, key: str, text: str, words: int, groups: int) -> DataFrame:
    """``key``, ``ref`` (a hash of key and text that finds the row again), set size, class (a 128-bit
    hash of the set) and the prefix keys of each group of orders. A text without words has size 0,
    no class and no prefix keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for at, texts in text_blocks(batch.column(2)):
                runs, bounds = shingles(hasher.split(texts), words)
                sizes, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
                keys = prefix_keys(runs, bounds[full], groups)
                counts, classes = np.zeros(len(texts), np.int64), [None] * len(texts)
                for i in full:
                    own = np.unique(runs[bounds[i]:bounds[i + 1]])
                    counts[i], classes[i] = len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, groups, 0))))
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).slice(at, len(texts)) for i in (0, 1)), pa.array(counts), pa.array(classes, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                    [key, "ref", "n_shingles", "class", "prefixes"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ref long, n_shingles long, class binary, prefixes array<long>"
    return docs.select(key, row_ref(key, text), F.col(text).cast("string")).mapInArrow(run, schema)


def row_ref(key: str, text: str) -> F.Column:
    return F.xxhash64(key, text).alias("ref")


def near_pairs(sets: list[np.ndarray], threshold: tuple[int, int]) -> np.ndarray:
    """Which of these sets are linked, as a square table; each is linked with itself."""
    top, bottom = threshold
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = min(4096, int(token.max()) + 1)
    for low in range(0, int(token.max()) + 1, width):
        here = (token >= low) & (token < low + width)
        table = np.zeros((len(sets), width), np.float32)
        table[member[here], token[here] - low] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    return bottom * common >= top * (sizes[:, None] + sizes[None, :] - common)


def first_linked(near: np.ndarray) -> np.ndarray:
    """For each set, the first set of its component under the links among these sets."""
    roots = np.arange(len(near))
    while True:
        lower = np.where(near, roots[None, :], len(near)).min(axis=1)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def count_links(near: np.ndarray, sets: list[np.ndarray], groups: int, prefix: int, sides: np.ndarray,
                copies: np.ndarray) -> np.ndarray:
    """For each set, the rows of the other sets it is linked with.

    Two sets may meet under several prefixes, and those of one block meet wherever that block is
    compared. Their link counts under the smallest prefix they share, and there once.
    """
    counts = np.zeros(len(sets), np.int64)
    at = np.flatnonzero(near.sum(axis=1) > 1)
    if len(at):
        own = [sets[i] for i in at]
        starts = np.cumsum([0, *(len(s) for s in own[:-1])])
        side = sides[at]
        here = near[np.ix_(at, at)] & ((side[:, None] == 0) | (side[:, None] != side[None, :]))
        np.fill_diagonal(here, False)
        for keys in prefix_keys(np.concatenate(own), starts, groups).T:
            here &= (keys[:, None] != keys[None, :]) | (keys[:, None] >= prefix)
        counts[at] = here @ copies[at]
    return counts


def compare_candidates(members: DataFrame, words: int, threshold: tuple[int, int]) -> DataFrame:
    """Links ``a``, ``b`` between classes, enough to connect all that are similar within a group, and
    ``n_links``, which summed over ``a`` gives the rows of all classes that are similar to it.

    ``members`` has the columns of ``grouped_candidates`` and text, with the rows of a group in one
    partition and next to each other.
    """
    groups = order_groups(threshold[0] / threshold[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        group, rows, sets = None, [], []

        def links() -> pa.RecordBatch:
            classes, prefixes, sides, copies = zip(*rows, strict=True)
            near = near_pairs(sets, threshold)
            roots = first_linked(near)
            counts = count_links(near, sets, groups, prefixes[0], np.array(sides), np.array(copies))
            at = np.flatnonzero((roots != np.arange(len(sets))) | (counts > 0))
            return pa.RecordBatch.from_arrays([pa.array([classes[i] for i in at], pa.binary()), pa.array([classes[i] for i in roots[at]], pa.binary()),
                                               pa.array(counts[at])], ["a", "b", "n_links"])

        for batch in batches:
            for at, texts in text_blocks(batch.column(5)):
                runs, bounds = shingles(hasher.split(texts), words)
                owners = zip(*(batch.column(k).slice(at, len(texts)).to_pylist() for k in range(5)), strict=True)
                for i, (g, *row) in enumerate(owners):
                    if g != group:
                        if len(sets) > 1:
                            yield links()
                        group, rows, sets = g, [], []
                    elif row[0] == rows[-1][0]:  # a repeated row, which ``copies`` has counted
                        continue
                    rows.append(row)
                    sets.append(np.unique(runs[bounds[i]:bounds[i + 1]]))
        if len(sets) > 1:
            yield links()

    return members.select("group", "class", "prefix", "side", "copies", "text").mapInArrow(run, "a binary, b binary, n_links long")


def grouped_candidates(classes: DataFrame) -> DataFrame:
    """``group``, ``prefix``, ``side`` and ``ref`` of every set that shares a prefix with another one.

    Prefixes with the same sets count once, under the smallest of them. A prefix with many sets is
    split into blocks, and each two blocks meet in a group of their own, where ``side`` is -1 for one
    and 1 for the other; it is 0 where a block meets itself.
    """
    prefixes = staged(classes.select("class", "ref", "copies", F.explode("prefixes").alias("prefix")), "prefixes")
    shared = (prefixes.groupBy("prefix")
              .agg(F.count("*").alias("size"), F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("sets"))
              .where("size > 1").groupBy("size", "sets").agg(F.min("prefix").alias("prefix")))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    return (prefixes.join(shared, "prefix").withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("class", "ref", "copies", "prefix", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
                    F.xxhash64("prefix", F.least("own", "other"), F.greatest("own", "other")).alias("group")))


def near_copy_sets(docs: DataFrame, key: str, text: str, words: int, threshold: tuple[int, int]) -> DataFrame:
    """``key``, ``ref``, ``n_shingles``, ``n_links`` and ``root`` of every row: rows with one root are
    connected."""
    sets = staged(shingle_sets(docs, key, text, words, order_groups(threshold[0] / threshold[1])), "shingle-sets")
    classes = sets.where("class IS NOT NULL").groupBy("class").agg(
        F.min("ref").alias("ref"), F.first("prefixes").alias("prefixes"), F.count("*").alias("copies"))
    texts = docs.select(row_ref(key, text), F.col(text).cast("string").alias("text"))
    members = (grouped_candidates(classes).join(texts, "ref").select("group", "class", "prefix", "side", "copies", "text")
               .repartition("group").sortWithinPartitions("group", "class"))
    links = staged(compare_candidates(members, words, threshold), "compared")
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "class")
    equal = classes.where("copies > 1").select("class", (F.col("copies") - 1).alias("n_links"))
    counts = links.select(F.col("a").alias("class"), "n_links").unionByName(equal).groupBy("class").agg(F.sum("n_links").alias("n_links"))
    found = staged(counts.join(roots, "class", "left"), "linked")
    return (sets.select(key, "ref", "n_shingles", "class").join(found, "class", "left")
            .select(key, "ref", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "class").alias("root")))


def join_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                     threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """``key``, ``n_shingles``, ``n_links`` and ``component_id`` for every row of ``docs``.

    Two texts are linked when the share of common shingles (runs of ``words`` words, A-Z in lower
    case, each counted once) among all of theirs is at least ``threshold``, a fraction.
    ``n_links`` counts the other rows that a row is linked with. ``component_id`` is the smallest
    ``key`` that is reachable over links. A text of fewer words is one shingle; a null text or one without words has none and is a component of its own. Rows with
    equal texts share a component whatever their keys, a row with a null key never names one, and
    further columns are ignored.
    """
    sets = near_copy_sets(docs, key, text, words, threshold)
    names = staged(sets.where("root IS NOT NULL").groupBy("root").agg(F.min(key).alias("component_id")), "names")
    return sets.join(names, "root", "left").select(key, "n_shingles", "n_links", F.coalesce("component_id", key).alias("component_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                     threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """``docs`` with one row of each component of ``join_near_copies``, that with the smallest key.
    Rows without words stay, but of rows that repeat both key and text only one does."""
    sets = near_copy_sets(docs, key, text, words, threshold)
    chosen = (sets.where("root IS NOT NULL").groupBy("root")
              .agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("ref"))).alias("least")).select("least.ref")
              .unionByName(sets.where("root IS NULL").select("ref")))
    first = Window.partitionBy("ref").orderBy("ref")
    return (docs.select(F.struct("*").alias("row"), row_ref(key, text)).join(chosen, "ref", "left_semi")
            .withColumn("rank", F.row_number().over(first)).where("rank = 1").select("row.*"))
