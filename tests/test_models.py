"""Markov attribution, clusters and propensity on small made-up journeys."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from clickmart.operators import learning, markov

T = dt.datetime(2025, 11, 1)


def _sessions(spark, journeys):
    rows = []
    for u, chans in journeys.items():
        for i, ch in enumerate(chans):
            src, med = ch.split("/")
            rows.append((u, i, T + dt.timedelta(days=i), src, med))
    return spark.createDataFrame(rows, "user_id string, ga_session_id bigint, "
                                       "session_start_timestamp timestamp_ntz, "
                                       "session_source string, session_medium string")


def _brute_force(journeys, buyers, removed=None):
    counts = {}
    for u, chans in journeys.items():
        states = ["(start)"] + [c.replace("/", " / ") for c in chans]
        states.append("(conversion)" if u in buyers else "(null)")
        for a, b in zip(states, states[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    names = sorted({s for p in counts for s in p})
    idx = {s: i for i, s in enumerate(names)}
    P = np.zeros((len(names), len(names)))
    for (a, b), c in counts.items():
        P[idx[a], idx[b]] += c
    P = P / np.maximum(P.sum(axis=1, keepdims=True), 1)
    for absorbing in ("(conversion)", "(null)"):
        P[idx[absorbing], idx[absorbing]] = 1.0
    if removed:
        r = idx[removed]
        P[:, idx["(null)"]] += P[:, r]
        P[:, r] = 0
        P[r, :] = 0
        P[r, idx["(null)"]] = 1
    dist = np.zeros(len(names))
    dist[idx["(start)"]] = 1
    for _ in range(2000):
        dist = dist @ P
    return dist[idx["(conversion)"]]


def test_markov_removal_effects_match_power_iteration(spark):
    journeys = {"a": ["g/cpc"], "b": ["m/email"], "c": ["g/cpc", "m/email"],
                "d": ["m/email", "g/cpc", "g/cpc"], "e": ["s/social"]}
    buyers = {"a", "c", "d"}
    sessions = _sessions(spark, journeys)
    conv = spark.createDataFrame([(u, T + dt.timedelta(days=10), 10.0) for u in sorted(buyers)],
                                 "user_id string, purchase_timestamp timestamp_ntz, "
                                 "purchase_revenue double")
    got = {(r.source, r.medium): r for r in
           markov.markov_channel_attribution(spark, sessions, conv).collect()}
    base = _brute_force(journeys, buyers)
    for ch in ("g / cpc", "m / email", "s / social"):
        want = 1 - _brute_force(journeys, buyers, ch) / base
        src, med = ch.split(" / ")
        assert abs(got[(src, med)].removal_effect - want) < 1e-9
    assert abs(sum(r.attributed_conversions for r in got.values()) - 3) < 1e-9
    assert abs(sum(r.attributed_revenue for r in got.values()) - 30.0) < 1e-6


def test_clusters_separate_obvious_groups(spark):
    rows = [(f"a{i}", 1 + i % 3, 20 + i % 2, 1000.0 + i, 10, 100) for i in range(30)]
    rows += [(f"b{i}", 300 + i % 5, 1, 5.0 + i % 2, 0, 0) for i in range(30)]
    rfm = spark.createDataFrame(rows, "user_id string, recency int, frequency int, "
                                      "monetary double, s int, e int")
    eng = rfm.select("user_id", F.col("s").alias("user_sessions_last_30d"),
                     F.col("e").alias("event_count_last_30d"))
    got = learning.customer_clusters(rfm.drop("s", "e"), eng, k=2).collect()
    by_group = {g: {r.cluster for r in got if r.user_id.startswith(g)} for g in "ab"}
    assert len(by_group["a"]) == 1 and len(by_group["b"]) == 1 and by_group["a"] != by_group["b"]


def test_propensity_ranks_carting_users_higher(spark):
    # Made-up browsing: users who cart often buy in the final week.
    latest = dt.datetime(2025, 12, 31, 12)
    rows = []
    for i in range(400):
        u = f"u{i:03d}"
        carts = i % 4
        for j in range(1 + carts):
            rows.append((u, "add_to_cart" if j < carts else "page_view",
                         latest - dt.timedelta(days=20, hours=j)))
        if carts >= 2 and i % 5 != 0:
            rows.append((u, "purchase", latest - dt.timedelta(days=1)))
    ev = spark.createDataFrame(rows, "user_id string, event_name string, "
                                     "event_timestamp timestamp_ntz") \
        .withColumn("ga_session_id", F.lit(1).cast("bigint"))
    scored = learning.purchase_propensity(ev).toPandas()
    assert len(scored) == 400 and scored.probability.between(0, 1).all()
    assert scored.held_out.mean() < 0.35
    labels = scored.user_id.str[1:].astype(int).map(lambda i: int(i % 4 >= 2 and i % 5 != 0))
    h = scored[scored.held_out]
    ranks = h.probability.rank()
    pos, neg = labels[h.index].sum(), (1 - labels[h.index]).sum()
    auc = (ranks[labels[h.index] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc > 0.8


def test_markov_journey_stops_at_first_purchase(spark):
    sessions = _sessions(spark, {"a": ["g/cpc", "m/email"]})
    conv = spark.createDataFrame([("a", T + dt.timedelta(hours=1), 5.0)],
                                 "user_id string, purchase_timestamp timestamp_ntz, "
                                 "purchase_revenue double")
    got = {(r.from_state, r.to_state): r.n
           for r in markov.journey_transitions(sessions, conv).collect()}
    assert got == {("(start)", "g / cpc"): 1, ("g / cpc", "(conversion)"): 1}
