"""Ranked search against a brute-force version; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from floorflow.llm import best, lexical_search
from floorflow.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, most):
    counts = {d: Counter(terms(t)) for d, t in documents if terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 100 - 25 + (25 * sum(c.values()) * n) // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, d))
        found |= {(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    vocabulary = ["the", "of", "Été", "日本", "x-ray", *(f"w{k}" for k in range(300))]
    say = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, weights=[90, 60, 20, 9, 9, *(60 / (k + 1) for k in range(300))], k=n))
    documents = [(k, say(draw.choice([1, 3, 8, 8, 8, 30, 30, 200]))) for k in range(600)]
    documents += [(1000 + k, documents[5][1]) for k in range(40)]  # ties
    documents += [(2000, None), (2001, ""), (2002, " .,;\n"), (2003, say(40_000)), (2004, "THE The tHe"), (2005, "É é")]
    items = [(k, say(12)) for k in range(30)] + [(50, documents[5][1]), (51, None), (52, "?"), (53, "neverseen"), (54, "the the THE"), (55, "É")]
    return documents, items


def test_search_equals_brute_force(spark, texts, monkeypatch):
    documents, items = texts
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, rank int").repartition(3)
    queries = spark.createDataFrame(items + items[:3], "item_id long, text string")
    expected = brute_force(documents, items, 20)
    index = build_index(docs)
    assert {tuple(r) for r in search(index, queries).collect()} == expected
    assert search(index, queries).count() == len(expected)
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 100)
    monkeypatch.setattr(best, "MOST_FOUND", 50)
    assert {tuple(r) for r in search(index, queries, 5).collect()} == brute_force(documents, items, 5)


def test_empty_tables_find_nothing(spark, texts):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert search(build_index(none), items).count() == 0
    some = spark.createDataFrame([(None, "the"), (1, "the")], "doc_id long, text string")
    assert [r.doc_id for r in search(build_index(some), items.where("item_id = 54")).collect()] == [1]
    assert search(build_index(some), items.limit(0)).count() == 0


def test_a_task_reads_few_strata_at_once(spark, texts, monkeypatch):
    index = build_index(spark.createDataFrame(texts[0], "doc_id long, text string").coalesce(1))
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "STRATA_AT_ONCE", 4)
    longest = []

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    def observed(step):
        def run(*given):
            longest.append(index.strata.mapInArrow(sizes, "n long").agg(F.max("n")).first()[0])
            return step(*given)

        return run

    for name in ("_holding", "work_table"):
        monkeypatch.setattr(lexical_search, name, observed(getattr(lexical_search, name)))
    assert {tuple(r) for r in search(index, items).collect()} == brute_force(*texts, 20)
    assert longest == [4, 4]
    assert index.strata.mapInArrow(sizes, "n long").agg(F.max("n")).first()[0] > 4
