"""Toxicity scores from the nearest labelled examples.

Every word of the labelled examples is a term. A term weighs more the rarer it is
and the more toxic examples use it beyond chance, but none weighs nothing, so every
text with a known word is compared. The exact nearest examples come from an index
that adds up rare terms by their postings and frequent terms by blocks of examples,
where blocks whose largest weights can't reach the nearest set are skipped.
Neighbours vote with their similarity, and the votes are calibrated on the examples
themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.scratch import Scratch

MAX_EXAMPLES = 12_000
NEIGHBOURS = 25
BLOCK = 64
FREQUENT = 1 / 16  # share of the examples from which a term's weights are kept as a full column
BATCH = 64
PRIOR_VOTES = 1.0
LEAST_RELEVANCE = 0.1
TELLING = 3.0  # standard deviations from which a term is shown as evidence
LETTERS = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Lower-case words in their order."""
    return LETTERS.findall((text or "").lower())


class BlockMaxIndex:
    """Exact cosine search over sparse examples with block-wise upper bounds.

    An example is a sequence of (term number, count). ``relevance`` multiplies the
    weight of each term.
    """

    def __init__(self, examples: Sequence, terms: int, block: int = BLOCK,
                 relevance: np.ndarray | None = None):
        self.block, self.n = block, len(examples)
        pairs = [np.asarray(e, np.int32).reshape(-1, 2) for e in examples]
        found = np.bincount(np.concatenate([e[:, 0] for e in pairs]), minlength=terms) \
            if pairs else np.zeros(terms, np.int64)
        self.weight = np.log((1 + self.n) / (1 + found)) + 1
        if relevance is not None:
            self.weight = self.weight * relevance
        frequent = np.flatnonzero(found > FREQUENT * self.n)
        self.column = np.full(terms, -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.full = np.zeros((-(-self.n // block) * block, len(frequent)), np.float32)
        rare = []
        for i, e in enumerate(pairs):
            w, column = self.weigh(e), self.column[e[:, 0]]
            self.full[i, column[column >= 0]] = w[column >= 0]
            rare.append((e[column < 0, 0], w[column < 0].astype(np.float32)))
        self.most = self.full.reshape(-(-self.n // block), block, len(frequent)).max(axis=1)
        of = np.concatenate([t for t, _ in rare]) if rare else np.zeros(0, np.int32)
        order = np.argsort(of, kind="stable")
        self.starts = np.append(0, np.cumsum(np.bincount(of, minlength=terms)))
        self.ids = np.repeat(np.arange(self.n, dtype=np.int32), [len(t) for t, _ in rare])[order]
        self.weights = (np.concatenate([w for _, w in rare]) if rare
                        else np.zeros(0, np.float32))[order]

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of length 1 for rows of (term number, count)."""
        w = (1 + np.log(counts[:, 1])) * self.weight[counts[:, 0]]
        return w / np.sqrt((w * w).sum()) if len(w) else w

    def vector(self, counts: Sequence) -> list[tuple[int, float]]:
        """(term number, weight) of an example, of length 1."""
        counts = np.asarray(counts, np.int32).reshape(-1, 2)
        return list(zip(counts[:, 0].tolist(), self.weigh(counts).tolist()))

    def nearest(self, counts: Sequence, k: int, skip: int = -1) -> list[tuple[float, int]]:
        """The ``k`` examples of largest positive cosine: (cosine, example), best first.

        ``skip`` leaves one example out. Which of several examples with the same
        cosine as the last one are taken is fixed by their order.
        """
        scores, ids = self.nearest_of_each([counts], k, [skip])[0]
        return list(zip(scores.tolist(), ids.tolist()))

    def nearest_of_each(self, queries: Sequence, k: int,
                        skip: Sequence[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """(cosines, examples) as :meth:`nearest` finds them, for each query."""
        if not self.n:
            return [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]
        queries = [np.asarray(q, np.int32).reshape(-1, 2) for q in queries]
        size = len(self.full)
        row = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        term = np.concatenate([q[:, 0] for q in queries])
        weight = np.concatenate([self.weigh(q) for q in queries])
        rare = self.column[term] < 0
        asked = np.zeros((len(queries), self.full.shape[1]), np.float32)
        asked[row[~rare], self.column[term[~rare]]] = weight[~rare]

        start, stop = self.starts[term[rare]], self.starts[term[rare] + 1]
        length = stop - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        scores = np.bincount(np.repeat(row[rare] * size, length) + self.ids[at],
                             np.repeat(weight[rare], length) * self.weights[at],
                             len(queries) * size).reshape(-1, size).astype(np.float32)
        scores[:, self.n:] = -2
        for i, left_out in enumerate(skip or ()):
            if left_out >= 0:
                scores[i, left_out] = -2

        best, reached = self.reached(scores, k)
        open_ = best + asked @ self.most.T >= reached[:, None] - 1e-5  # more than rounding takes
        for b in np.flatnonzero(open_.any(axis=0)) if asked.shape[1] else ():
            who, part = np.flatnonzero(open_[:, b]), slice(b * self.block, (b + 1) * self.block)
            scores[who, part] += asked[who] @ self.full[part].T

        found = []
        for s, least in zip(scores, self.reached(scores, k)[1]):
            ids = np.flatnonzero(s >= max(least - 1e-6, 1e-7))
            near = np.round(s[ids].astype(float), 6)  # sums differ in the last digits by batch
            first = np.lexsort((ids, -near))[:k]
            found.append((near[first], ids[first]))
        return found

    def reached(self, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Each block's best score, and a score that ``k`` examples reach, for each query."""
        best = scores.reshape(len(scores), -1, self.block).max(axis=2)
        if best.shape[1] < k:
            return best, np.zeros(len(scores), np.float32)
        return best, np.maximum(np.partition(best, -k, axis=1)[:, -k], 0)


class ToxicityModel:
    """Labelled examples, their index and the calibration of their votes.

    ``examples`` are rows of (term number, count), as :meth:`count` returns them.
    """

    def __init__(self, terms: list[str], ids: list, examples: list[np.ndarray], toxic: list[int],
                 neighbours: int = NEIGHBOURS):
        self.terms, self.k = terms, neighbours
        self.number = {t: i for i, t in enumerate(terms)}
        spoken = [i for i, e in enumerate(examples) if len(e)]
        silent = [toxic[i] for i, e in enumerate(examples) if not len(e)]
        self.share = (sum(toxic) + 1) / (len(toxic) + 2)
        self.silent_score = (sum(silent) + self.share) / (len(silent) + 1)
        self.ids = [ids[i] for i in spoken]
        self.toxic = np.array([toxic[i] for i in spoken], float)
        examples = [examples[i] for i in spoken]
        self.excess = excess_use(examples, self.toxic, len(terms))
        self.index = BlockMaxIndex(examples, len(terms),
                                   relevance=LEAST_RELEVANCE + np.maximum(self.excess, 0))
        votes = [self.vote(*near) for at in range(0, len(examples), BATCH)
                 for near in self.index.nearest_of_each(
                     examples[at:at + BATCH], self.k,
                     range(at, min(at + BATCH, len(examples))))]
        self.slope, self.shift = calibrate(np.array(votes), self.toxic)

    def count(self, text: str | None) -> np.ndarray:
        """Rows of (term number, count) for the known words of a text."""
        found = np.fromiter(map(self.number.get, words(text), repeat(-1)), np.int32)
        return np.stack(np.unique(found[found >= 0], return_counts=True), axis=1)

    def vote(self, near: np.ndarray, ids: np.ndarray) -> float:
        """Share of toxic neighbours, each counted by its closeness."""
        return float((near @ self.toxic[ids] + PRIOR_VOTES * self.share)
                     / (near.sum() + PRIOR_VOTES))

    def score(self, texts: Sequence[str | None]) -> Iterator[tuple[float, list[str], list]]:
        """For each text: calibrated probability, telling terms, ids of the nearest examples."""
        for at in range(0, len(texts), BATCH):
            counts = [self.count(t) for t in texts[at:at + BATCH]]
            for found, (near, ids) in zip(counts, self.index.nearest_of_each(counts, self.k)):
                if not len(found):
                    yield self.silent_score, [], []
                    continue
                x = self.slope * logit(self.vote(near, ids)) + self.shift
                telling = found[self.excess[found[:, 0]] >= TELLING, 0]
                yield (float(1 / (1 + np.exp(-x))), [self.terms[t] for t in telling],
                       [self.ids[i] for i in ids])


def excess_use(examples: list[np.ndarray], toxic: np.ndarray, terms: int) -> np.ndarray:
    """By how many standard deviations more toxic examples have each term than by chance."""
    if not examples:
        return np.zeros(terms)
    term = np.concatenate([e[:, 0] for e in examples])
    n = np.bincount(term, minlength=terms)
    bad = np.bincount(term, np.repeat(toxic, [len(e) for e in examples]), terms)
    p = toxic.mean()
    return (bad - n * p) / np.sqrt(n * p * (1 - p) + 1e-9)


def logit(p):
    return np.log(p / (1 - p))


def calibrate(votes: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve from votes to probabilities.

    A weak pull towards (1, 0) keeps the curve rising when examples are few.
    """
    slope, shift = 1.0, 0.0
    if not len(votes):
        return slope, shift
    x = logit(np.clip(votes, 1e-6, 1 - 1e-6))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(slope * x + shift)))
        w = p * (1 - p)
        g = np.array([((p - toxic) * x).sum() + (slope - 1), (p - toxic).sum() + shift])
        h = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 1]])
        step = np.linalg.solve(h, g)
        slope, shift = slope - step[0], shift - step[1]
        if abs(step).max() < 1e-9:
            break
    return max(float(slope), 1e-3), float(shift)


def fit(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from the labelled rows of ``df``, from ``max_examples`` of them at most.

    Labels with a NULL id or value are ignored; an id with several labels counts
    as toxic if one of them is. Which rows are taken when there are more is
    decided by a hash of their id. Without any toxic example every text gets a
    low score.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    rows = (df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(known), "id"))  # at most max_examples rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.unique(np.array(words(t), object), return_counts=True)
                     for t in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1),
                 pa.array([w for w, _ in found], pa.list_(pa.string())),
                 pa.array([n for _, n in found], pa.list_(pa.int32()))],
                ["id", "toxic", "words", "counts"])
    kind = rows.schema["id"].dataType.simpleString()
    examples = Scratch(df.sparkSession, "toxicity").store(
        rows.select("id", "toxic", "text")
        .mapInArrow(count, f"id {kind}, toxic int, words array<string>, counts array<int>")) \
        .orderBy("id").toArrow().combine_chunks()
    if not len(examples):
        return ToxicityModel([], [], [], [])
    lists = examples["words"].chunk(0)
    coded = lists.flatten().dictionary_encode()
    pairs = np.stack([coded.indices.to_numpy(), examples["counts"].chunk(0).flatten().to_numpy()],
                     axis=1)
    ends = np.cumsum(lists.value_lengths().to_numpy())
    return ToxicityModel(coded.dictionary.to_pylist(), examples["id"].to_pylist(),
                         np.split(pairs, ends[:-1]),
                         [int(t > 0) for t in examples["toxic"].to_pylist()])


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """For every row: (id, score, terms, examples).

    ``score`` is the calibrated probability that a reader would label the text
    toxic, from the text alone. ``terms`` are those of its words that toxic
    examples use clearly more often than others, and ``examples`` the ids of the
    labelled examples that voted, best first. NULL and empty texts and those
    without any known word get the score of such examples and no evidence. Other
    columns are ignored; repeated rows each get their row.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = list(shared.value.score(b.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([s for s, _, _ in found], pa.float64()),
                 pa.array([t for _, t, _ in found], pa.list_(pa.string())),
                 pa.array([e for _, _, e in found], pa.list_(example_type))],
                ["id", "score", "terms", "examples"])
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    example_type = pa.string() if kind == "string" else pa.int64()
    example_kind = "string" if kind == "string" else "bigint"
    return (rows.mapInArrow(run, f"id {kind}, score double, terms array<string>, "
                                 f"examples array<{example_kind}>")
            .withColumnRenamed("id", id_col))


def drop_toxic(df: DataFrame, model: ToxicityModel, threshold: float,
               text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text scores below ``threshold``, with all their columns."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s for s, _, _ in shared.value.score(texts.tolist())], dtype=float)
    return df.filter(score(F.col(text_col).cast("string")) < threshold)
