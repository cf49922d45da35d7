"""Distributed algorithms against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from clickmart.functions.components import connected_components

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ntile(n_rows: int, n: int) -> list[int]:
    q, r = divmod(n_rows, n)
    out = []
    for b in range(n):
        out += [b + 1] * (q + (1 if b < r else 0))
    return out


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=20))
def test_connected_components_brute_force(spark, edges):
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    want = {n: n for a, b in edges for n in (a, b) if a != b}
    for _ in want:
        for a, b in edges:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert got == want


@SETTINGS
@given(sessions=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 60 * 24 * 60)),
                         max_size=25),
       purchases=st.lists(st.tuples(st.sampled_from(["u", "v", None]),
                                    st.integers(0, 60 * 24 * 60), st.integers(1, 2)),
                          max_size=8))
def test_purchase_touchpoints_brute_force(spark, sessions, purchases):
    from clickmart.operators.entities import purchase_touchpoints
    t0 = dt.datetime(2025, 10, 1)
    lookback = dt.timedelta(days=29)
    s_rows = [(u, i, t0 + dt.timedelta(minutes=m), f"s{i}", "m") for i, (u, m) in enumerate(sessions)]
    # Purchases exactly 29 days after a session test the inclusive lower bound.
    c_rows = []
    for j, (u, m, copies) in enumerate(purchases):
        ts = t0 + dt.timedelta(minutes=m)
        if s_rows and j % 2 == 0:
            ts = s_rows[j % len(s_rows)][2] + lookback
        c_rows += [(f"p{j}", u, ts)] * copies
    s = spark.createDataFrame(s_rows, "user_id string, ga_session_id bigint, "
                                      "session_start_timestamp timestamp_ntz, "
                                      "session_source string, session_medium string")
    c = spark.createDataFrame(c_rows, "purchase_id string, user_id string, "
                                      "purchase_timestamp timestamp_ntz")
    got = sorted((r.purchase_id, r.touchpoint_source or "") for r in
                 purchase_touchpoints(c, s).collect())
    want = []
    for pid, u, ts in c_rows:
        hits = [src for (su, _, start, src, _) in s_rows
                if u is not None and su == u and ts - lookback <= start < ts]
        want += [(pid, h) for h in hits] or [(pid, "")]
    assert got == sorted(want)
