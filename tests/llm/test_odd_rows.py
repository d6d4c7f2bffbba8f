"""Every operator over nulls, empty and very long texts, repeated rows, empty tables and columns whose
names clash with its own."""

import os

import pytest

from turnstile.llm import (fingerprints, language, line_rules, manifest, mixing, near_copies, phrases, pieces, quality,
                           repeats, secret_scan, token_counts, url_filter)

SCHEMA = "doc_id long, text string, source string, lang string, ref long, row long, class string, _rank int, size string"
LONG = "word " * 60_000 + "x" * 300_000


def model(name="piece_bpe_32k.model"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def known(docs):
    return language.LanguageModel([], *([[]] * 4)) if docs is None else language.train_languages(docs)


OPERATORS = {
    "pieces": lambda d: pieces.decode_ids(pieces.encode_texts(d, model()), model()),
    "rules": line_rules.judge_documents,
    "shared lines": line_rules.remove_shared_lines,
    "fingerprints": fingerprints.fingerprint_texts,
    "successors": fingerprints.compare_with_successors,
    "secrets": secret_scan.scan_texts,
    "masks": secret_scan.mask_secrets,
    "near copies": near_copies.join_near_copies,
    "quality": lambda d: quality.score_quality(d, quality.train_quality(d, d.selectExpr("doc_id", "doc_id % 2 AS quality"))),
    "languages": lambda d: language.identify_languages(d, known(d)),
    "mix": mixing.mix_sources,
    "manifest": lambda d: manifest.build_manifest(d, manifest.row_digest("doc_id", "text")),
    "repeats": repeats.remove_repeats,
    "lengths": lambda d: token_counts.encoded_lengths(d, model("byte_bpe_50k.tiktoken")),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    row = lambda i, text, source="a", lang="en": (i, text, source, lang, 1, 2, "c", 3, "s")
    return spark.createDataFrame([row(1, None), row(2, ""), row(3, LONG), row(4, "one two", None, None), row(4, "one two", None, None),
                                  row(5, "one two"), row(None, "no key here", "b"), row(6, " \n\t "), row(7, "é 日本 ▁", "b", "fr")], SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_out_for_each_row_in(odd_docs, name):
    assert OPERATORS[name](odd_docs).count() == odd_docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_url_filter_takes_odd_rows_and_nothing_to_learn(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "no host", "x"), (2, "no host", "x"), (3, "http://A.com", "x"), (None, "ftp://b.org/p?q", "x")],
                                 "page_id long, url string, host string")
    out = url_filter.filter_urls(rows, {"org/": "allow"}).collect()
    assert len(out) == 5 and {r.verdict for r in out} == {"allow"}
    assert {(r.page_id, r.host, r.path, r.rule) for r in out} == {
        (1, "", "", None), (2, "", "", None), (3, "a.com", "", None), (None, "b.org", "/p", "org/")}
    assert url_filter.filter_urls(rows.limit(0), {}).count() == 0


def test_phrases_of_odd_rows(odd_docs):
    found = phrases.mine_phrases(odd_docs).collect()
    assert [(r.lang, r.phrase, r.a, r.n) for r in found] == [("en", "word word word", 59_998, 60_006)]
    assert phrases.mine_phrases(odd_docs.limit(0)).count() == 0


def test_columns_named_like_helpers_keep_their_values(spark):
    names = ["ref", "row", "rank", "copies", "copy", "found", "verdict", "doomed", "item", "size", "_ref", "_rank", "_copy", "_found"]
    text = "the quick brown fox jumps over the lazy dog and runs far away from here"
    docs = spark.createDataFrame([(i, f"{text} {i}" * 3, "a", "en", *(f"{n}{i}" for n in names)) for i in range(6)],
                                 f"doc_id long, text string, source string, lang string, {', '.join(f'{n} string' for n in names)}")
    results = [near_copies.drop_near_copies(docs), mixing.take_mix(docs), line_rules.remove_shared_lines(docs, verdict="judged"),
               language.keep_known_languages(docs, language.train_languages(docs))]
    for out in results:
        rows = out.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_dropping_and_mixing_keep_the_columns(odd_docs):
    kept = near_copies.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    # The three rows "one two" are one group; rows without words stay.
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
