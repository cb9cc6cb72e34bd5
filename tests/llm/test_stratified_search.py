"""Ranked search against scores computed for every pair of item and document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpusloom.llm import stratified_search
from corpusloom.llm.shared import staged

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def plain_ranks(docs, items, k):
    """Rows ``(item_id, rank, doc_id, score)`` from the score of every document for every item."""
    counted = [(d, Counter(plain_terms(t))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked, rows = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(plain_terms(text))
    for item, terms in asked.items():
        scored = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scored += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_terms_are_those_of_the_pattern():
    text = "".join(map(chr, range(0x250))) + " ÀB's a_b x-1 K  z \U0001f600 İ"
    assert [t.decode() for t in stratified_search.terms_of(text.encode())] == plain_terms(text)
    assert stratified_search.terms_of(None) == []


@pytest.mark.parametrize("block", [3, 4096])
def test_ranks_equal_scores_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(stratified_search, "BLOCK_DOCUMENTS", block)
    rng = random.Random(block)
    words = [f"w{i}" for i in range(60)] + ["Été", "THE", "x_y"]

    def text(n):
        return " ".join(words[min(int(rng.expovariate(0.1)), len(words) - 1)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 5, 5, 40, 300]))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "!?"), (403, docs[7][1]), (7, docs[7][1]), (404, text(20_000))]
    items = [(i, text(rng.choice([1, 4, 20]))) for i in range(25)]
    items += [(25, None), (26, ""), (27, "unheard of"), (28, docs[7][1]), (3, "w1 w50"), (28, docs[7][1])]
    frame = spark.createDataFrame([(*d, 1, 2, "x") for d in docs], "doc_id long, text string, m int, terms int, tfs string")
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    found = stratified_search.rank_documents(frame, asked, k=7)
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items, 7)


def test_many_items_are_searched_in_groups(spark, monkeypatch):
    monkeypatch.setattr(stratified_search, "QUERY_BYTES", 40)
    docs, items = [(i, f"a b{i % 5} c{i}") for i in range(30)], [(i, f"b{i % 5} c{i} a") for i in range(12)]
    found = stratified_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items, 3)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    for docs, items in ((some.where("false"), asked), (some, asked.where("false"))):
        found = stratified_search.rank_documents(docs, items)
        assert found.count() == 0 and found.columns == ["item_id", "rank", "doc_id", "score"]


def test_files_of_a_staged_table_can_be_limited(spark):
    table = staged(spark.range(0, 40, 1, 1), "limited", 16)
    assert sorted(r["count"] for r in table.groupBy(F.input_file_name()).count().collect()) == [8, 16, 16]
