"""Spelling variants, languages and ranked search against brute force or held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import find_on_executors, search, spelling
from tillstar.llm.languages import detect_languages, learn_languages
from tillstar.llm.search import best_documents
from tillstar.llm.spelling import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(texts, length, least, factor):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= length and c >= least}
    near = {w: [x for x in n if _one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= factor * n[w]}
    root = dict(zip(n, n))
    for w in n:
        while root[w] in form:
            root[w] = form[root[w]]
    return {(w, form.get(w), root[w], n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("branch, length", [(20_000, 6), (30, 6), (30, 1)])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, branch, length):
    find_on_executors(spark)
    monkeypatch.setattr(spelling, "BRANCH", branch)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abeénÉ"), rng.integers(1, 9))) for _ in range(60)] + ["x" * 30, "x" * 31, "x" * 29 + "y", "ab" * 20, "ab" * 20 + "b"]  # invented words
    texts = [" ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w[:i] + w[i + 1:] if rng.random() < 0.3 else w
                      for w, i in zip(rng.choice(words, 400, p=np.arange(65, 0, -1) / 2145), rng.integers(0, 8, 400))) for _ in range(8)]
    texts += [None, "", "12 34", texts[0], "ÀÉ×÷, don't", "chained " * 27 + "chainee " * 9 + "chaanee " * 3]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, word string")
    got = {tuple(r) for r in spelling_variants(docs, least_length=length, least_count=2, factor=3).collect()}
    assert got == _variants(texts, length, 2, 3)
    assert any(r[1] and r[1] != r[2] for r in got)  # forms that lead further
    assert spelling_variants(docs.where("false")).collect() == []


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PART_BYTES", 7)
    monkeypatch.setattr(search, "PART_BYTES", 7)
    text = "éé abcdefghij é×÷ñ 日本 xyz ùùùùùùùùùùùù a é"
    raw = text.encode()
    assert [w for p in spelling._parts(raw) for w in spelling.WORD.findall(p)] == spelling.WORD.findall(raw)
    assert [t for part in search.text_terms(text) for t in part] == search.TERM.findall(raw)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn_languages(docs.where("doc_id % 4 <> 0"))
    found = detect_languages(docs.where("doc_id % 4 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, sure, n = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("certain").cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97 and sure > 0.9


def test_languages_of_odd_rows(spark):
    # Sentences made up for the test.
    rows = [("a", "one two three", "en"), ("b", "eins zwei drei", "de"), ("c", None, "de"), (None, "", None), ("d", "12 !?", "en"), ("e", "x", None), ("e", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string").withColumn("score", F.lit("kept"))
    got = {(r.doc_id, r.language) for r in detect_languages(docs, learn_languages(docs)).collect()}
    assert {("a", "en"), ("b", "de"), ("c", "und"), (None, "und"), ("d", "und")} < got
    nothing = learn_languages(docs.where("false"))
    assert {(r.language, r.score, r.certain) for r in detect_languages(docs, nothing).collect()} == {("und", 0.0, False)}
    assert detect_languages(docs.where("false"), nothing).collect() == []


@pytest.mark.parametrize("items_at_once, postings", [(2000, 1 << 21), (2, 40)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, items_at_once, postings):
    find_on_executors(spark)
    monkeypatch.setattr(search, "ITEMS", items_at_once)
    monkeypatch.setattr(search, "POSTINGS", postings)
    rng = np.random.default_rng(7)
    words = ["The", "the", "é", "x1", "日本", "rare", "a", "b", "c-d", "E_f"]  # invented texts
    docs = [(int(i // 2), " ".join(rng.choice(words, rng.integers(1, 60), p=np.arange(10, 0, -1) / 55))) for i in range(90)]
    docs += [(200, None), (201, ""), (202, "- _"), (203, "rare"), (203, "rare"), (204, "the " * 3000)]
    items = [(1, "the rare x1"), (2, "É 日本"), (3, None), (4, "unseen"), (5, "a b c d"), (5, "a e f")]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(d, c) for d, t in docs if (c := Counter(term.findall((t or "").translate(LOWER))))]
    total, frequency = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    expected = []
    for item in range(1, 6):
        asked = {t for i, text in items if i == item for t in term.findall((text or "").translate(LOWER))}
        scores = []
        for d, c in counted:
            m = 10 + 90 * sum(c.values()) * len(counted) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * frequency[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if c[t]), d))
        expected += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:10], 1) if s < 0]
    table = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(tuple(r) for r in best_documents(table, asked).collect()) == expected
    assert best_documents(table.where("false"), asked).collect() == best_documents(table, asked.where("false")).collect() == []
