"""Item recommendations: what each list may hold, and that it follows the browser's interest."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from clickmart.functions import latest_value
from clickmart.operators import recommend
from clickmart.plans.data import ShopData

T = dt.datetime(2025, 12, 1)
SCHEMA = "user_uid string, item_id string, event_timestamp timestamp_ntz, event_name string"


def lists(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out[r.user_id].append(r)
    return out


def test_lists_follow_what_similar_browsers_want(spark):
    """Made-up shoppers of two kinds: each wants items of its own kind."""
    rng = np.random.default_rng(1)
    rows = [(f"u{u}", f"{'ab'[u % 2]}{rng.integers(15)}", T + dt.timedelta(minutes=int(u * 30 + i)),
             "view_item") for u in range(120) for i in range(6)]
    got = lists(recommend.recommend_items(spark.createDataFrame(rows, SCHEMA), dt.datetime(2026, 1, 1)))
    own = [r.item_id[0] == "ab"[int(u[1:]) % 2] for u, found in got.items() for r in found]
    assert len(got) == 120 and np.mean(own) > 0.9


def test_bought_items_and_placeholders_are_left_out(spark):
    event = lambda user, item, name="view_item", day=0: (user, item, T + dt.timedelta(days=day), name)
    rows = [event("u", f"i{i}") for i in range(12)] + [event("u", f"i{i}", "Purchase") for i in range(4)]
    rows += [event("v", "i0"), event("v", "(not set)"), event("v", " "), event("v", None),
             event(None, "i9"), event("late", "i1", day=20), event("w", "i2", "scroll")]
    got = lists(recommend.recommend_items(spark.createDataFrame(rows, SCHEMA)))
    assert set(got) == {"u", "v"}
    assert {r.item_id for r in got["u"]} == {f"i{i}" for i in range(4, 12)}  # fewer remain
    assert len(got["v"]) == 10 and got["v"][0].item_id == "i0"
    empty = recommend.recommend_items(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["user_id", "rank", "item_id", "score"] and empty.count() == 0


def test_lists_reach_most_of_what_popularity_reaches(spark, data_dir):
    items = ShopData(spark, f"{data_dir}/sf0.1").named_items
    until = dt.datetime.combine(latest_value(items, "event_timestamp").date(), dt.time()) \
        - dt.timedelta(days=7)
    seen = recommend.interactions(items).toPandas()
    before, after = seen[seen["at"] < until], seen[seen["at"] >= until]
    later = after.groupby("user_id").item_id.agg(set)
    got = lists(recommend.recommend_items(items))
    assert set(got) == set(before.user_id)
    bought = before[before.kind == "purchase"].groupby("user_id").item_id.agg(set)
    for user, found in got.items():
        names = [r.item_id for r in found]
        assert [r["rank"] for r in found] == list(range(1, 11)) and len(set(names)) == 10
        assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
        assert not set(names) & bought.get(user, set())
    popular = set(before.item_id.value_counts().index[:10])
    judged = [u for u in got if u in later.index]
    hits = np.mean([bool(later[u] & {r.item_id for r in got[u]}) for u in judged])
    assert len(judged) > 300
    assert hits >= 0.9 * np.mean([bool(later[u] & popular) for u in judged])
