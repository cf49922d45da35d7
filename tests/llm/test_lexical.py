"""Lexical search against scoring every document."""

from __future__ import annotations

import math
import re

import numpy as np

from clickmart.llm import lexical

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(TERM, lower)


def every_score(docs, query):
    """(score, id) of all documents above 0."""
    found = [(i, words(t)) for i, t in docs]
    n, length = sum(bool(w) for _, w in found), sum(len(w) for _, w in found)
    for i, own in found:
        score = 0
        for t in words(query):
            if t in own:
                df, tf = sum(t in w for _, w in found), own.count(t)
                m = 25 + 75 * len(own) * n // length
                score += (math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                          * (10 ** 9 * tf // (1000 * tf + 8 * m)))
        if score > 0:
            yield score, i


def ranked(docs, query, k=10):
    order = sorted(every_score(docs, query), key=lambda r: (-r[0], r[1] is not None, r[1] or 0))
    return [(rank, i, score) for rank, (score, i) in enumerate(order[:k], 1)]


def test_results_are_those_of_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES", 3)  # several blocks of queries
    rng = np.random.default_rng(6)
    names = [f"w{i}" for i in range(60)] + ["Über", "über", "ÉTÉ", "a_b", "x-Y"]
    share = 1 / np.arange(1, len(names) + 1)
    text = lambda n: " ".join(rng.choice(names, n, p=share / share.sum()))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(700)]
    docs += [(700 + i, docs[i][1]) for i in range(40)]  # ties
    docs += [(900, None), (901, ""), (902, "?!"), (903, text(9000)), (None, docs[3][1])]
    items = [(1, text(12)), (2, "w0 w0 Über"), (3, "absent"), (4, None), (5, text(200)), (6, "w59 W59"),
             (7, "?")]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs],
                               "doc_id bigint, text string, rank int, item_id int").repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    got = lexical.search(df, queries).collect()
    for item, query in items:
        mine = sorted((r["rank"], r.doc_id, r.score) for r in got if r.item_id == item)
        assert mine == ranked(docs, query or "")


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical.search(docs, items.limit(0)).count() == 0


def test_bounds_spare_most_documents():
    """Documents about one of many subjects: few are scored for a query on one of them."""
    rng = np.random.default_rng(8)
    docs = [[b"s%d_%d" % (i % 50, w) for w in rng.integers(0, 40, 30)] for i in range(5000)]
    corpus = lexical.Corpus(5000, 150_000)
    search = lexical.Search([{b"s7_%d" % w: 5000 for w in range(10)}], corpus, 10)
    for at in range(0, 5000, 500):
        search.show(list(range(at, at + 500)), docs[at:at + 500])
    assert len(search.best[0]) == 10 and search.scored < 150
