"""Null, empty and repeated rows, clashing column names and empty tables, for every corpus operator."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillstar.llm import find_on_executors
from tillstar.llm.bpe import encode_documents
from tillstar.llm.language_model import score_texts
from tillstar.llm.licences import licence_notices
from tillstar.llm.neighbours import nearest_neighbours
from tillstar.llm.packing import pack_documents
from tillstar.llm.passages import remove_repeated_passages, repeated_passages
from tillstar.llm.sampling import add_fingerprints, with_followers
from tillstar.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillstar.llm.toxicity import learn_toxicity, score_toxicity
from tillstar.llm.urls import Rule, judge_urls

SCHEMA = "doc_id long, text string, row_number string, part int, spans string, component_id int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test."""
    find_on_executors(spark)
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [(1, "One two three four."), (1, "One two three four."), (2, None), (None, "null id"), (3, ""), (4, " \n "), (5, long), (None, None)]
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in rows], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


PER_ROW = {
    "groups": near_duplicate_groups,
    "encoded": lambda d: encode_documents(d, tokenizer("word_bpe_49k.json")),
    "scored": lambda d: score_texts(d, "doc_id < 4"),
    "toxic": lambda d: score_toxicity(d, learn_toxicity(d.select((F.col("doc_id") % 2).alias("toxic"), "text"))),
    "fingerprints": lambda d: add_fingerprints(d, {"text": "fingerprint"}),
    "cut": remove_repeated_passages,
}
OTHERS = {
    "kept": drop_near_duplicates,
    "packed": lambda d: pack_documents(d, tokenizer("byte_bpe_50k.json")),
    "passages": repeated_passages,
    "licences": licence_notices,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_each_row_has_a_result(docs, name):
    assert len(PER_ROW[name](docs).collect()) == 8
    assert PER_ROW[name](docs.where("false")).collect() == []


@pytest.mark.parametrize("name", OTHERS)
def test_odd_rows_do_no_harm(docs, name):
    OTHERS[name](docs).collect()
    assert OTHERS[name](docs.where("false")).collect() == []


def test_followers_of_odd_rows(docs):
    for d, n in ((docs, 8), (docs.where("false"), 0)):
        rows, order, guest = with_followers(d)
        assert rows.withColumn("next", F.lead("text").over(order)).where(~F.col(guest)).count() == n


def test_odd_urls(spark):
    # URLs made up for the test.
    urls = [None, "", "no scheme", "http://A.com/x", "http://a.com", "http://a.com", "http://b.org/?q=://c", "x://notcom/y"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, address string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, [Rule("allow", "com"), Rule("block", "a.com", "/x")]).collect()}
    assert got == {0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("a.com", "/x", "a.com/x"), 4: ("a.com", "", None),
                   5: ("a.com", "", None), 6: ("b.org", "/", None), 7: ("notcom", "/y", None)}
    assert judge_urls(pages.where("false"), []).collect() == []


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [None, 1.0]), (7, [0.0, 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [(r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in nearest_neighbours(vectors, "vec_id > 0", k=3).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 0.0), (1, 2, 7, 1.414214), (2, 1, 1, 0.0), (2, 2, 7, 1.414214), (7, 1, 1, 1.414214), (7, 2, 2, 1.414214)]
    assert nearest_neighbours(vectors.where("false"), "true").collect() == []
