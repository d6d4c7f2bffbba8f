"""Exact histogram of encoded lengths.

Documents are counted by encoded length once. Sums over all longer lengths then answer, for every
context limit and without touching a text again, how many documents fit, how many tokens a
truncation keeps and where any quantile lies.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .staging import staged
from .words import text_blocks

ship_by_value(__name__)

# Pre-tokenisation pattern of the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Lengths summed in one window partition; block totals carry the sums across blocks.
BLOCK = 4096


def _encoding(rank_lines: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoded_lengths(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``n_tokens`` of every whole text under a byte-pair rank file; null counts as empty."""
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                counts = [len(encoding.encode_ordinary(t)) if t else 0 for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(run, "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens`` with the documents of that length and, for all documents at
    least that long and all shorter ones, their number and tokens.

    - ``docs_from`` and ``tokens_from``: documents of this length or more, and their tokens
    - ``truncated_tokens``: tokens kept when this length is the context limit
    - ``share_within``: share of documents that fit the limit whole, so the first length where it
      reaches q is the q-quantile

    Null lengths are left out; no lengths give no rows. The histogram is written once, as both the
    lengths and the block totals read it and the texts should be encoded a single time.
    """
    histogram = staged(lengths.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count("*").alias("docs")),
                       "length-histogram")
    counts = (histogram.withColumn("tokens", F.col("n_tokens") * F.col("docs"))
              .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("all_tokens"))
    down = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (counts.join(blocks, "block")
            .withColumn("docs_from", F.sum("docs").over(down) + F.col("docs_after"))
            .withColumn("tokens_from", F.sum("tokens").over(down) + F.col("tokens_after"))
            .select("n_tokens", "docs", "tokens", "docs_from", "tokens_from",
                    (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from"))
                    .alias("truncated_tokens"),
                    ((F.col("all_docs") - F.col("docs_from") + F.col("docs")) / F.col("all_docs"))
                    .alias("share_within")))


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit, the documents that are longer and the tokens truncation keeps,
    from a ``length_table``. The limits are a short list of parameters."""
    asked = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits]))
    longer = F.col("n_tokens") > F.col("limit")
    return (table.select(asked.alias("limit"), "n_tokens", "docs", "tokens").groupBy("limit").agg(
        F.sum(F.when(longer, F.col("docs")).otherwise(0)).alias("docs_cut"),
        F.sum(F.when(longer, F.col("docs") * F.col("limit")).otherwise(F.col("tokens"))).alias("tokens_kept")))


def quantiles(table: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length within which each share of the documents lies, from a ``length_table``."""
    asked = F.explode(F.array(*[F.lit(float(x)) for x in shares]))
    return (table.select(asked.alias("share"), "n_tokens", "share_within").where("share_within >= share")
            .groupBy("share").agg(F.min("n_tokens").alias("n_tokens")))
