"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before kept, and the data folder. All but
the last return documents with the columns they came with, in which what they decided has been done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import language, mixing, near_copies, pieces, secret_scan
from turnstile.llm.queries import read, tokenizer
from turnstile.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language can't be told."""
    return language.keep_known_languages(docs, language.train_languages(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares four fifths of its five-word shingles."""
    return near_copies.drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts and counts their characters anew."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents until every source has its share of words."""
    return mixing.take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document in the mix."""
    ids = pieces.encode_texts(docs, tokenizer("piece_bpe_32k.model"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_near_copies),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each one's result is written and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
