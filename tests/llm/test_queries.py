"""The jobs over a data folder: digests, agreement with plain Python, and accuracy on held-out rows."""

import hashlib
import os
import zlib

import corpus_pipeline
import pytest

from turnstile.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}


def test_piece_digests(spark, sf0001, docs):
    from sentencepiece import SentencePieceProcessor

    plain = SentencePieceProcessor(model_file=queries.tokenizer("piece_bpe_32k.model"))
    rows = queries.piece_digests(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = plain.encode(docs[r.doc_id].text)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(plain.decode(ids)))


def test_held_out_languages(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = [r for r in queries.language_predictions(spark, sf001).collect() if r.held_out]
    assert {r.doc_id for r in rows} == {i for i in lang if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) > 0.98 * len(rows)


def test_held_out_quality(spark, sf001):
    label = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    rows = [r for r in queries.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in label]
    assert sum(r.predicted == label[r.doc_id] for r in rows) > 0.95 * len(rows)


def test_pipeline_keeps_columns_and_most_documents(spark, sf0001, docs):
    frame = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, sf0001).dtypes == frame.dtypes, name
    out = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in out.collect()} <= set(docs) and out.count() > 0.7 * len(docs)
