"""Profiles of runs of months against exact counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from clickmart.plans import jobs
from clickmart.plans.data import ShopData

MONTHS = [dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1)]


def test_every_run_is_close_to_its_exact_profile(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    events = ShopData(spark, root).events.selectExpr(
        "trunc(event_date, 'month') month", "event_name", "user_id",
        "engagement_time_msec time").toPandas()
    got = jobs.profile_any_months(spark, root).collect()
    months = sorted(set(events.month))
    wanted = {(a, b, name) for a in months for b in months
              for name in set(events.event_name[(events.month >= a) & (events.month <= b)])}
    assert len(got) == len(wanted) and {tuple(r)[:3] for r in got} == wanted
    for r in got:
        part = events[(events.month >= r.first_month) & (events.month <= r.last_month)
                      & (events.event_name == r.event_name)]
        users, times = part.user_id.nunique(), np.sort(part.time.dropna())
        assert r["rows"] == len(part)
        assert abs(r.approx_users - users) <= (2 if users < 40 else 0.05 * users)
        for q, value in ((0.5, r.p50_engagement_msec), (0.9, r.p90_engagement_msec)):
            if not len(times):
                assert value is None
                continue
            lowest = max(int(np.floor((q - 0.02) * (len(times) - 1))) - 1, 0)
            highest = min(int(np.ceil((q + 0.02) * (len(times) - 1))) + 1, len(times) - 1)
            assert times[lowest] <= value <= times[highest]
