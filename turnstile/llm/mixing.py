"""Mixing of sources to target weights.

Each source has a target number of words, so each of its documents an expected number of copies
with a fractional part. Pivotal rounding pairs two documents and moves words between their
fractions, in a random direction that keeps both expectations, until one fraction is 0 or 1. The
other goes on to the next pair. Small groups are folded side by side, and what each leaves over
meets in the next level of a tree, so a source ends within a short document of its target.

The longest documents of a source can't be paired like that, as others may lack the words to decide
them. They are decided first, one after another, each paired with all shorter documents at once: the
shorter ones take on the difference, and no copy is given or refused that they couldn't make up for. The last few documents of a small source are decided together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

WORD = r"[^\x20\x09-\x0D]+"
MOST = 3.0
# Documents folded in one group, and documents ranked in one window partition.
FOLD, RANKED = 64, 4096
# Documents of each source that are decided before all others, longest first, and the last documents
# of a source with no others, which are decided together.
LONGEST, TOGETHER = 64, 4


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words for each source, from its ``source`` and ``size`` rows.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn, and share all words by
    weight. No target exceeds MOST times the source's own words; the excess goes to the others by
    weight. With all sources ordered by the level at which they reach that limit, the common level
    of the others follows from running sums. One row for each source is ordered in one place.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("limit", MOST * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), F.lit(0.0)))
            .select("source", "source_size", "source_docs", "weight", "target"))


def uniform(*columns: str | Column) -> Column:
    """A number in (0, 1) that depends on the given values alone."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 40)).cast("double") + 0.5) / float(1 << 40)


def pair(held: Column, item: Column) -> Column:
    """Moves words between two fractions; the one that is decided then comes first.

    The held document gains or loses words until it is decided, however many pairs that takes. It
    gains with a probability of its fraction: a gain keeps its draw below the fraction, a loss
    above it, so the draw stands for one direction.
    """
    to_held = F.least(1 - held["part"], item["part"] * item["mass"] / held["mass"])
    to_item = F.least(1 - item["part"], held["part"] * held["mass"] / item["mass"])
    gain_held, gain_item = to_held * held["mass"], to_item * item["mass"]
    gains = held["draw"] < held["part"]
    held_part = F.when(gains, held["part"] + to_held).otherwise(held["part"] - gain_item / held["mass"])
    item_part = F.when(gains, item["part"] - gain_held / item["mass"]).otherwise(item["part"] + to_item)
    off = lambda part: F.least(F.abs(part), F.abs(1 - part))
    held, item = held.withField("part", held_part), item.withField("part", item_part)
    return F.when(off(held_part) <= off(item_part), F.array(held, item)).otherwise(F.array(item, held))


def fold(items: Column) -> Column:
    """All items, decided one after another; the last one keeps the fraction that is left."""
    def step(done: Column, item: Column) -> Column:
        return F.concat(F.slice(done, 1, F.size(done) - 1), pair(F.element_at(done, -1), item))

    return F.aggregate(F.slice(items, 2, FOLD), F.slice(items, 1, 1), step)


def round_level(items: DataFrame, level: int) -> DataFrame:
    """One level of the tree: ``items`` with new fractions, and ``open`` for those left over. Long
    documents are decided first, so that what is left over, and missing from a target, is short."""
    expected = F.ceil(F.col("source_docs") / float(RANKED * FOLD ** level))
    ranked = Window.partitionBy("source", "range").orderBy("item.draw", "item.id", "item.mass", "item.ref")
    return (items.withColumn("item", F.col("item").withField("draw", uniform("item.ref", "item.mass", F.lit(level))))
            .withColumn("range", F.pmod(F.xxhash64("item.ref", F.lit(~level)), expected))
            .withColumn("fold", F.floor((F.row_number().over(ranked) - 1) / FOLD))
            .groupBy("source", "range", "fold").agg(F.first("source_docs").alias("source_docs"), F.sort_array(F.collect_list(
                F.struct((-F.col("item.mass")).alias("last"), "item.draw", "item.id", "item.mass", "item.ref", "item.part", "item.whole")))
                .alias("items")).withColumn("items", F.transform("items", lambda x: x.dropFields("last")))
            .select("source", "source_docs", F.posexplode(fold(F.col("items"))).alias("at", "item"), F.size("items").alias("n"))
            .select("source", "source_docs", "item", (F.col("at") == F.col("n") - 1).alias("open")))


def decide_longest(items: Column, target: Column, size: Column) -> Column:
    """``copies`` of each of ``items``, from long to short, with the ``target`` and ``size`` that are left
    for all documents after them."""
    def step(before: Column, item: Column) -> Column:
        ratio = F.when(before["size"] > 0, before["target"] / before["size"]).otherwise(1.0)
        wanted = F.floor(ratio) + F.when(item["draw"] < ratio - F.floor(ratio), 1).otherwise(0)
        size = before["size"] - item["size"]

        def choice(copies: Column) -> Column:
            target = before["target"] - copies * item["size"]
            beyond = F.greatest(-target, target - MOST * size, F.lit(0.0))  # words that the others can't make up for
            return F.struct(F.round(beyond, 3), F.abs(copies - wanted), copies.alias("copies"), target.alias("target"))

        best = F.array_min(F.transform(F.sequence(F.lit(0), F.lit(int(MOST))), choice))
        done = F.struct(item["row"].alias("row"), best["copies"].cast("double").alias("copies"))
        return F.struct(best["target"].alias("target"), size.alias("size"), F.concat(before["done"], F.array(done)).alias("done"))

    none = F.array().cast("array<struct<row:bigint,copies:double>>")
    return F.aggregate(items, F.struct(target.cast("double").alias("target"), size.cast("bigint").alias("size"), none.alias("done")), step)


def decide_together(items: Column, target: Column) -> Column:
    """``copies`` of each of a few ``items``, those that come nearest to ``target`` of all combinations."""
    choices = int(MOST) + 1
    copies = lambda code, i: F.pmod(F.floor(code / F.pow(F.lit(choices), i)), F.lit(choices))
    words = lambda code: F.aggregate(F.transform(items, lambda item, i: item["size"] * copies(code, i)), F.lit(0).cast("bigint"), lambda a, b: a + b)
    codes = F.sequence(F.lit(0), F.pow(F.lit(choices), F.size(items)).cast("int") - 1)
    best = F.array_min(F.transform(codes, lambda code: F.struct(F.abs(target - words(code)), code.alias("code"))))["code"]
    return F.transform(items, lambda item, i: F.struct(item["row"].alias("row"), copies(best, i).cast("double").alias("copies")))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each row of ``docs``.

    ``size`` counts the words of the whole text (null: 0), ``target`` is the number of words wanted
    from the row's source, ``copies`` how often the row is taken and ``taken`` the words that makes.
    ``ref`` is a hash of key and text. No row is taken more than MOST times. Choices depend on keys
    and texts alone, so reruns agree. Rows without a source form a source of their own, repeated
    rows are drawn one by one, and further columns are ignored.
    """
    sizes = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(source).cast("string").alias("source"),
                               F.xxhash64(key, text).alias("ref"),
                               F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = staged(source_targets(sizes), "targets")
    known = sizes.withColumn("none", F.col("source").isNull()).withColumn("source", F.coalesce("source", F.lit("")))
    named = targets.withColumn("none", F.col("source").isNull()).withColumn("source", F.coalesce("source", F.lit("")))
    by_length = F.struct((-F.col("size")).alias("last"), uniform("ref", F.lit(-1)).alias("draw"), "row", "size")
    longest = (known.withColumn("item", by_length)
               .withColumn("rank", F.row_number().over(Window.partitionBy("source", "none").orderBy("item"))).where(F.col("rank") <= LONGEST)
               .groupBy("source", "none").agg(F.sort_array(F.collect_list("item")).alias("items"))
               .join(named, ["source", "none"])
               .withColumn("alone", F.greatest(F.size("items") - F.when(F.col("source_docs") > LONGEST, 0).otherwise(TOGETHER), F.lit(0)))
               .withColumn("left", decide_longest(F.slice("items", F.lit(1), F.col("alone")), F.col("target"), F.col("source_size")))
               .withColumn("last", decide_together(F.slice("items", F.col("alone") + 1, F.lit(TOGETHER)), F.col("left.target"))))
    longest = staged(longest.select("source", "none", "left", F.concat("left.done", "last").alias("done"), F.element_at("items", -1).alias("shortest")), "longest")
    ratio = F.when(F.col("left.size") > 0, F.least(F.greatest(F.col("left.target") / F.col("left.size"), F.lit(0.0)), F.lit(MOST))).otherwise(1.0)
    rest = known.join(longest.select("source", "none", "shortest", ratio.alias("ratio")), ["source", "none"])
    first = longest.select(F.explode("done").alias("done")).select("done.row", "done.copies")
    both = (known.join(first, "row").select(*known.columns, "copies")
            .unionByName(rest.where(by_length > F.col("shortest")).select(*known.columns, F.col("ratio").alias("copies"))))
    items = (both.join(named, ["source", "none"])
             .select(F.struct("source", "none").alias("source"), "source_docs", F.struct(
                 F.lit(0.0).alias("draw"), "id", F.greatest("size", F.lit(1)).cast("double").alias("mass"), F.struct("ref", "size").alias("ref"),
                 (F.col("copies") - F.floor("copies")).alias("part"), F.floor("copies").alias("whole")).alias("item")))
    decided = [items.where("item.part = 0").select("source", "item")]
    left = items.where("item.part > 0")
    most = targets.agg(F.max("source_docs")).first()[0] or 1
    for level in range(int(math.log(most, FOLD)) + 2):
        done = staged(round_level(left, level), "rounded")
        decided.append(done.where("NOT open").select("source", "item"))
        left = done.where("open").drop("open")
    last = F.when(F.col("item.part") > uniform("item.ref", F.lit(-1)), 1.0).otherwise(0.0)
    decided.append(left.select("source", F.col("item").withField("part", last).alias("item")))
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.unionByName(more)
    rows = rows.select("source.*", F.col("item.id").alias(key), F.col("item.ref.ref").alias("ref"), F.col("item.ref.size").alias("size"),
                       (F.col("item.whole") + F.round("item.part")).cast("long").alias("copies"))
    return (rows.join(named.drop("weight", "source_docs"), ["source", "none"])
            .select(key, F.when(~F.col("none"), F.col("source")).alias("source"), "ref", "size", "source_size", "target",
                    "copies", (F.col("size") * F.col("copies")).alias("taken")))


def take_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, with its columns."""
    taken = mix_sources(docs, key, source, text).groupBy("ref").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    first = Window.partitionBy("ref").orderBy("ref")
    return (docs.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("ref")).join(taken, "ref")
            .withColumn("rank", F.row_number().over(first)).where("rank = 1")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
