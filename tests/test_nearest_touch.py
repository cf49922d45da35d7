"""First and last touch found along the timeline, against trying every session."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from clickmart.operators.attribution import nearest_touch_attribution

T = dt.datetime(2025, 10, 1)
MONTH = dt.timedelta(days=29)


@pytest.mark.parametrize("latest", [True, False])
def test_winner_is_that_of_all_pairs(spark, latest):
    rng = np.random.default_rng(3)
    hours = lambda: T + dt.timedelta(hours=int(rng.integers(0, 90 * 24 / 6)) * 6)  # many equal times
    channels = [("a", "x"), ("b", "x"), ("a", "w"), ("(direct)", "(none)"), (None, "x"), ("", "")]
    sessions = [(f"u{rng.integers(12)}", hours(), *channels[rng.integers(6)]) for _ in range(150)]
    sessions += [("edge", T, "a", "x"), (None, T, "a", "x")]
    purchases = [(f"p{i}", f"u{rng.integers(12)}", hours(), float(i), 1 + i % 2) for i in range(120)]
    purchases += [("e1", "edge", T, 1.0, 1), ("e2", "edge", T + MONTH, 2.0, 1), ("n", None, T, 1.0, 1),
                  ("e3", "edge", T + MONTH + dt.timedelta(microseconds=1), 3.0, 1)]
    want = Counter()
    for name, user, at, revenue, repeats in purchases:
        touches = [(t, s, m) for u, t, s, m in sessions if u == user and user and at - MONTH <= t < at
                   and s not in (None, "(direct)")]
        if touches:
            time = (max if latest else min)(t for t, *_ in touches)
            want[name, user, revenue, at, time, *min(c for t, *c in touches if t == time)] += repeats
    got = nearest_touch_attribution(
        spark.createDataFrame(purchases, "purchase_id string, user_id string, purchase_timestamp "
                              "timestamp_ntz, purchase_revenue double, repeats long"),
        spark.createDataFrame(sessions, "user_id string, session_start_timestamp timestamp_ntz, "
                              "session_source string, session_medium string"), latest)
    assert Counter(map(tuple, got.collect())) == want and want.total() > 100
