"""Each operator applied to a whole table of a data folder.

Every function takes the session and the folder and returns one row for each row of the table, or
for each distinct length in ``token_lengths``. Tokenizer files lie in the folder that TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (fingerprints, language, line_rules, manifest, mixing, near_copies, phrases, pieces, quality,
               repeats, secret_scan, token_counts, url_filter)

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
BASE_SECRETS = ["assign", "access", "hex"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """One fifth of the documents, by their id, that no classifier learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every context limit keeps of the documents, by encoded length."""
    lengths = token_counts.encoded_lengths(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"))
    return token_counts.length_table(lengths)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they
    decode to."""
    model = tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode_ids(pieces.encode_texts(read(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules with the documents of a source as those of a host, and the digest of each text
    without the lines that they share."""
    cleaned = line_rules.remove_shared_lines(read(spark, data_dir, "documents"))
    return cleaned.select("verdict.*", F.sha2("text", 256).alias("cleaned_sha256"))


def successor_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and half rewritten copies, and how alike they are."""
    return fingerprints.compare_with_successors(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page by its URL."""
    return url_filter.filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document as ``kind:start:end``, with counts and a digest of the kinds
    that need no checksum."""
    found = secret_scan.scan_texts(read(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_SECRETS),
                        F.sha2(joined(of(*BASE_SECRETS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_copies.join_near_copies(read(spark, data_dir, "documents"), words=3, threshold=(90, 100))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = quality.train_quality(docs, read(spark, data_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "attention")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = language.train_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of the documents, one tree for each language, and a check of every row against
    it. One document in seven is checked with a wrong number of characters, which the check must find."""
    leaf = lambda n_chars: manifest.row_digest("doc_id", "source", "lang", n_chars, "text")
    wrong = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    checked = F.when(wrong, leaf(F.col("n_chars") + 1)).otherwise(leaf("n_chars"))
    rows = manifest.build_manifest(read(spark, data_dir, "documents"), leaf("n_chars"), keep={"checked": checked})
    return (rows.withColumn("folded_root", manifest.folded_root("checked"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("witness", ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of 20 words that stand earlier in the documents."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
