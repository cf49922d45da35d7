"""Ranked lexical search over whole tables, for a set of query texts.

A document's impact of a term grows with how often it has the term and shrinks with its
length. All impacts of a document fold into a short sketch: terms are hashed to its
places, and each place keeps the largest impact that falls on it. Looking up a query's
terms there gives a bound that its score can't exceed. Documents are scored exactly in
the order of their bounds, until the bounds fall below the results found so far.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TERM = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
PLACES = 8192  # places of a sketch
QUERIES = 1000  # query texts that are searched together
DOCUMENTS = 512  # documents whose sketches are compared at once
MERGE_PARTS = 64
LENGTH_PERCENT = 75  # how much of a document's length counts
REMEMBERED = 500_000


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters; only A-Z lower-cased."""
    return TERM.findall((text or "").encode().lower())


class Places(dict):
    """The place of each term in a sketch."""

    def __missing__(self, term: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[term] = place = zlib.crc32(term) % PLACES
        return place


def impacts(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Impact of terms that occur ``tf`` times in documents of relative ``length``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def term_weight(documents: int, having: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


class Corpus:
    """Counts over all documents, which a search needs."""

    def __init__(self, documents: int, occurrences: int):
        self.documents, self.occurrences = documents, occurrences

    def relative_length(self, n: int) -> int:
        """100 for a document of mean length."""
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.documents // self.occurrences


class Search:
    """The best ``k`` documents of each query among those it is shown."""

    def __init__(self, queries: list[dict[bytes, int]], corpus: Corpus, k: int):
        """``queries`` map terms to their weight times their number in the query."""
        self.queries, self.corpus, self.k, self.places = queries, corpus, k, Places()
        self.lookup = np.zeros((PLACES, len(queries)))  # whole numbers below 2 ** 53: exact
        for q, query in enumerate(queries):
            for term, weight in query.items():
                self.lookup[self.places[term], q] += weight
        self.best: list[list] = [[] for _ in queries]
        self.least = np.ones(len(queries))
        self.scored = self.shown = 0

    def show(self, ids: list, found: list[list[bytes]]) -> None:
        """Take documents by their ids and terms."""
        counts = [Counter(f) for f in found]
        sizes = [len(c) for c in counts]
        length = np.array([self.corpus.relative_length(len(f)) if f else 1 for f in found])
        tf = np.fromiter((n for c in counts for n in c.values()), np.int64, sum(sizes))
        place = np.fromiter((self.places[t] for c in counts for t in c), np.int64, sum(sizes))
        row = np.repeat(np.arange(len(found)), sizes)
        sketch = np.zeros(len(found) * PLACES)
        np.maximum.at(sketch, row * PLACES + place, impacts(tf, length[row]).astype(float))
        bound = sketch.reshape(-1, PLACES) @ self.lookup
        self.shown += bound.size
        for q in np.flatnonzero((bound >= self.least).any(axis=0)):
            rows = np.flatnonzero(bound[:, q] >= self.least[q])
            for at in rows[np.argsort(-bound[rows, q], kind="stable")]:
                if bound[at, q] < self.least[q]:
                    break
                self.score(q, ids[at], counts[at], int(length[at]))

    def score(self, q: int, doc_id: object, counts: Counter, length: int) -> None:
        self.scored += 1
        query = self.queries[q]
        score = sum(query[t] * impacts(counts[t], length) for t in query.keys() & counts.keys())
        if score > 0:
            best = self.best[q]
            heapq.heappush(best, (score, Descending(doc_id)))
            if len(best) > self.k:
                heapq.heappop(best)
            if len(best) == self.k:
                self.least[q] = best[0][0]


class Descending:
    """Orders ids from the last to the first; NULL is the first id."""

    def __init__(self, value: object):
        self.value = value

    def __lt__(self, other: "Descending") -> bool:
        if self.value is None or other.value is None:
            return self.value is not None
        return self.value > other.value


def count_terms(texts: DataFrame, asked: set[bytes]) -> tuple[Corpus, dict[bytes, int]]:
    """Totals over all ``texts``, and how many of them hold each asked term.

    Tasks return a row per asked term at most; sums pass through the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, occurrences, having = 0, 0, Counter()
        for b in batches:
            for text in b.column(0):
                found = terms(text.as_py())
                documents += bool(found)
                occurrences += len(found)
                having.update(asked.intersection(found))
        rows = [(None, documents, occurrences), *((t, n, 0) for t, n in having.items())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))],
            ["term", "documents", "occurrences"])
    sums = (texts.mapInArrow(run, "term binary, documents bigint, occurrences bigint")
            .groupBy("term").agg(F.sum("documents"), F.sum("occurrences")).collect())
    totals = next(((r[1], r[2]) for r in sums if r[0] is None), (0, 0))
    return Corpus(*totals), {bytes(r[0]): r[1] for r in sums if r[0] is not None}


def search(df: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", k: int = 10) -> DataFrame:
    """(query id, rank, id, score): the ``k`` best rows of ``df`` for each query text.

    Rows that share no term with a query, or only terms of no weight, aren't results; a
    query may thus have fewer than ``k``. Equal scores are ordered by ascending id, NULL
    first. NULL and empty texts have no terms. Rows of ``df`` that repeat are results of
    their own; repeated rows of ``queries`` count once, and queries that share an id but
    not their text are ranked each by itself. Other columns are ignored. Queries are taken
    in blocks of ``QUERIES``, each searched by two passes over ``df``.
    """
    spark = df.sparkSession
    asked = (queries.select(F.col(query_id_col).alias("query"),
                            F.col(query_text_col).cast("string").alias("text"))
             .distinct().orderBy("query", "text").toLocalIterator())
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    query_kind = queries.schema[query_id_col].dataType.simpleString()
    result = None
    while (block := list(islice(asked, QUERIES))) or result is None:
        found = search_block(docs, [Counter(terms(r["text"])) for r in block], k)
        names = spark.createDataFrame([(i, r["query"]) for i, r in enumerate(block)],
                                      f"number int, query {query_kind}")
        found = found.join(F.broadcast(names), "number").select(  # QUERIES rows at most
            F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
        result = found if result is None else result.unionByName(found)
    return result


def search_block(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """(number, rank, id, score) for queries given by their terms."""
    corpus, having = count_terms(docs.select("text"), {t for q in queries for t in q})
    weighted = [{t: n * term_weight(corpus.documents, having[t]) for t, n in q.items()
                 if t in having} for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hunt, id_type = Search(weighted, corpus, k), None
        for b in batches:
            id_type = b.schema.field(0).type
            for at in range(0, len(b), DOCUMENTS):
                part = b.slice(at, DOCUMENTS)
                hunt.show(part.column(0).to_pylist(), [terms(t.as_py()) for t in part.column(1)])
        rows = [(q, i.value, s) for q, best in enumerate(hunt.best) for s, i in best]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), id_type, pa.int64()))],
                ["number", "id", "score"])
    kind = docs.schema["id"].dataType.simpleString()
    best = docs.mapInArrow(run, f"number int, id {kind}, score bigint")
    best = best.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGE_PARTS)))
    for keys in (["number", "part"], ["number"]):  # the results of many tasks meet in two steps
        best = best.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))).filter(F.col("rank") <= k)
    return best.select("number", "rank", "id", "score")
