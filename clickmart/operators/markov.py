"""Data-driven multi-touch attribution with a first-order Markov model.

Each browser's journey is its sessions' normalised channels in start order,
ending in ``conversion`` at its first purchase (later sessions are not part
of the journey), or in ``null`` for browsers that never purchased.
Transition counts between states are aggregated on the cluster; the model
is then a small matrix over channels (its size depends on the number of
channels, not on rows). A channel's removal effect is the relative drop in
the probability of reaching ``conversion`` from ``start`` when the channel
is removed (its transitions lead to ``null``). Conversions and revenue are
credited in proportion to removal effects.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import money, normalize_channel
from clickmart.functions.ordered import with_previous

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def journey_transitions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) over all browser journeys.

    A buyer's journey ends at its first purchase: only sessions that started
    at or before it take part, followed by ``conversion``.
    """
    first_buy = (conversions.filter(F.col("user_id").isNotNull())
                 .groupBy("user_id").agg(F.min("purchase_timestamp").alias("first_buy")))
    s = (sessions.filter(F.col("user_id").isNotNull())
         .join(first_buy, "user_id", "left")
         .filter(F.col("first_buy").isNull()
                 | (F.col("session_start_timestamp") <= F.col("first_buy")))
         .select("user_id", "session_start_timestamp", "ga_session_id",
                 F.concat_ws(" / ", normalize_channel("session_source"),
                             normalize_channel("session_medium")).alias("state")))
    steps = with_previous(s, "user_id", "session_start_timestamp", "ga_session_id", ["state"]) \
        .select("user_id", F.coalesce("prev_state", F.lit(START)).alias("from_state"),
                F.col("state").alias("to_state"))
    buyers = conversions.filter(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("converted", F.lit(True))
    last = (s.groupBy("user_id")
            .agg(F.max_by("state", F.struct("session_start_timestamp",
                                            F.col("ga_session_id").isNull(),
                                            "ga_session_id")).alias("from_state"))
            .join(buyers, "user_id", "left")
            .select("user_id", "from_state",
                    F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL))
                    .alias("to_state")))
    return steps.unionByName(last).groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("n"))


def _conversion_probability(states: list[str], counts: dict, removed: str | None) -> float:
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    P = np.zeros((n, n))
    for (a, b), c in counts.items():
        P[idx[a], idx[b]] += c
    rows = P.sum(axis=1, keepdims=True)
    P = np.divide(P, rows, out=np.zeros_like(P), where=rows > 0)
    if removed is not None:
        r = idx[removed]
        P[:, idx[NULL]] += P[:, r]
        P[:, r] = 0.0
        P[r, :] = 0.0
        P[r, idx[NULL]] = 1.0
    transient = [i for s, i in idx.items() if s not in (CONVERSION, NULL)]
    Q = P[np.ix_(transient, transient)]
    R = P[np.ix_(transient, [idx[CONVERSION]])]
    x = np.linalg.solve(np.eye(len(transient)) - Q, R)
    return float(x[transient.index(idx[START]), 0])


def markov_channel_attribution(spark: SparkSession, sessions: DataFrame,
                               conversions: DataFrame) -> DataFrame:
    """Removal effect and credited conversions and revenue per channel."""
    counts = {(r["from_state"], r["to_state"]): r["n"]
              for r in journey_transitions(sessions, conversions).collect()}
    totals = conversions.agg(F.count(F.lit(1)).alias("c"),
                             F.sum(money("purchase_revenue")).cast("double").alias("r")).first()
    states = sorted({s for pair in counts for s in pair} | {START, CONVERSION, NULL})
    channels = [s for s in states if s not in (START, CONVERSION, NULL)]
    base = _conversion_probability(states, counts, None) if counts else 0.0
    effects = {c: (1.0 - _conversion_probability(states, counts, c) / base) if base > 0 else 0.0
               for c in channels}
    total_effect = sum(effects.values())
    rows = []
    for c in channels:
        share = effects[c] / total_effect if total_effect > 0 else 0.0
        src, med = c.split(" / ", 1)
        rows.append((src, med, effects[c], share * (totals["c"] or 0), share * (totals["r"] or 0.0)))
    return spark.createDataFrame(rows, "source string, medium string, removal_effect double, "
                                       "attributed_conversions double, attributed_revenue double")
