"""Manifest, repeated passages and phrases against plain models on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from turnstile.llm import manifest, phrases, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, at):
    out = []
    for level in tree[:-1]:
        out.append(level[at ^ 1] if at ^ 1 < len(level) else "")
        at //= 2
    return out


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("height", [10, 2])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rows = [(i * 3 % 101, f"té {i}" if i % 5 else None, lang) for i, lang in enumerate(["a"] * 37 + ["é"] * 16 + [None] * 3 + ["b"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    changed = F.when(F.col("doc_id") % 4 == 0, F.lit("0" * 64)).otherwise(manifest.row_digest("doc_id", "text"))
    out = manifest.build_manifest(docs, manifest.row_digest("doc_id", "text"), keep={"changed": changed})
    out = {r.doc_id: r for r in out.select("*", manifest.folded_root("leaf").alias("folded"), manifest.folded_root("changed").alias("other")).collect()}
    parts = [None, "a", "b", "é"]
    own = {p: sorted(r for r in rows if r[2] == p) for p in parts}
    trees = {p: levels([digest(field(r[0]), field(r[1])) for r in own[p]]) for p in parts}
    top = levels([trees[p][-1][0] for p in parts])
    for k, p in enumerate(parts):
        for i, r in enumerate(own[p]):
            got = out[r[0]]
            assert (got.leaf, got.subroot, got.root) == (trees[p][0][i], trees[p][-1][0], top[-1][0])
            assert got.witness == siblings(trees[p], i) + siblings(top, k)
            assert got.folded == got.root and (got.other == got.root) == (r[0] % 4 != 0)


def without_repeats(rows, length):
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            if run in seen:
                gone.update(range(i, i + length))
            seen.add(run)
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("length", [20, 7, 1])
def test_passages_that_stand_earlier_are_removed(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "BUNDLE", 2000)
    monkeypatch.setattr(repeats, "SHARE", 5000)
    rng = random.Random(length)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randint(1, 60))) for _ in range(12)]
    rows = [(i - 5, " \n".join(rng.choices(passages, k=rng.randint(1, 4))) + f" x{i}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a " * 50), (103, "é\xa0b " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs, length=length).collect()}
    assert got == without_repeats(rows, length)


def best_phrases(rows, least, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            w = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            words[lang or "und"] += len(w)
            own.update(tuple(w[i:i + d]) for d in (1, 2, 3) for i in range(len(w) - d + 1))
    out = set()
    for lang, own in counts.items():
        found = []
        for phrase, a in own.items():
            longer = [n for p, n in own.items() if len(p) > len(phrase) and phrase in (p[:len(phrase)], p[-len(phrase):]) and n >= least]
            if len(phrase) > 1 and a >= least and not any(100 * n >= 50 * a for n in longer):
                score, k = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])}
    return out


@pytest.mark.parametrize("small", [4096, 4])
def test_phrases_equal_plain_counts(spark, monkeypatch, small):
    monkeypatch.setattr(phrases, "SMALL", small)
    monkeypatch.setattr(phrases, "SHARE", 700)
    monkeypatch.setattr(phrases, "STRETCH", 300)
    rng = random.Random(small)
    vocabulary = ["New", "york", "City", "a", "b", "é", "c."]
    rows = [(rng.choice(["x", "y", None, "und"]), " ".join(rng.choices(vocabulary, weights=[5, 5, 5, 3, 2, 1, 1], k=30)) + rng.choice(["\n", "!", ""]))
            for _ in range(80)] + [("z", None), ("x", ""), (None, " . ")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = {tuple(r) for r in phrases.mine_phrases(docs, least=5, top=40).collect()}
    assert got == best_phrases(rows, 5, 40)
