"""Item interest, counted pair by pair from made-up events."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from clickmart.plans import jobs
from clickmart.sources.scratch import Scratch

END = dt.datetime(2025, 12, 30, tzinfo=dt.timezone.utc)
NAMES = ("add_to_cart", "add_to_cart", "view_item", "view_item", "purchase", "view_item_list")


def raw_events(seed: int = 3, n: int = 400) -> list[dict]:
    """Few browsers, times and sessions, so that events repeat with other sessions and items."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        at = END - dt.timedelta(days=rng.choice([0, 1, 2, 28, 29, 30, 40]))
        session = rng.choice([None, *range(12)])
        items = rng.choice([None, [], *([[
            rng.choice([None, dict(item_id=rng.choice(["a", "b", "c", "d", None]),
                                   price=rng.choice([None, 1.25, 3.1, 9.99]),
                                   quantity=rng.choice([None, 1, 3]))])
            for _ in range(rng.randint(1, 3))] for _ in range(4)])])
        rows.append(dict(
            event_date="20251230", event_timestamp=int(at.timestamp() * 1e6),
            event_name=rng.choice(NAMES), user_pseudo_id=rng.choice(["u", "v", "w", "x", None]),
            event_params=[dict(key="ga_session_id", value=dict(int_value=session))], items=items,
            platform="WEB"))
    catalogue = [dict(item_id=i, item_category=c) for i, c in zip("abc", ("shoes", "hats", "shoes"))]
    old = int((END - dt.timedelta(days=60)).timestamp() * 1e6)
    return rows + [dict(event_date="20251031", event_timestamp=old, event_name="view_item",
                        user_pseudo_id="idle", items=catalogue, event_params=[], platform="WEB")]


def expected(rows: list[dict], per_user: bool) -> dict:
    category = {"a": "shoes", "b": "hats", "c": "shoes"}
    lo = int((END - dt.timedelta(days=29)).timestamp() * 1e6)
    window = [r for r in rows if r["event_timestamp"] >= lo]
    event = lambda r: (r["event_timestamp"], r["user_pseudo_id"], r["event_name"])
    session = lambda r: (r["user_pseudo_id"] if per_user else None,
                         r["event_params"][0]["value"]["int_value"])
    items = defaultdict(list)
    for r in window:
        items[event(r)] += [i or {} for i in r["items"] or []]
    bought = {session(r) for r in window if r["event_name"] == "purchase" and session(r)[1] is not None}
    out = {}
    for user in {r["user_pseudo_id"] for r in rows} - {None}:
        pairs = [(r, i) for r in window if r["user_pseudo_id"] == user for i in items[event(r)]]
        named = lambda name: [(r, i) for r, i in pairs if r["event_name"] == name]
        ids = lambda found: {i["item_id"] for _, i in found if i.get("item_id")}
        carts, views = named("add_to_cart"), named("view_item")
        money = lambda x: Decimal(str(x)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        prices = [Decimal(str(i["price"])) for _, i in carts if i.get("price") is not None]
        categories = {category.get(i.get("item_id"), "unknown") for _, i in views}
        last = max(((r["event_timestamp"], category.get(i.get("item_id"), "unknown"))
                    for r, i in carts), default=(0, None))[1]
        left = sum(Decimal(str(i.get("price") or 0)) * (1 if i.get("quantity") is None else i["quantity"])
                   for r, i in carts if session(r) not in bought)
        out[user] = (len(ids(carts)) / len(ids(views)) if ids(views) else None,
                     money(left) if pairs else None,
                     money(sum(prices) / len(prices)) if prices else None, last,
                     len(ids(views)) / len(categories) if categories else None)
    return out


def test_the_export_is_read_three_times(spark, sf_small, monkeypatch):
    scans = lambda df: len(re.findall(r"FileScan parquet .*shop_events", df._jdf.queryExecution()
                                      .executedPlan().toString().split("Initial Plan")[0]))
    stored, store = [], Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda s, df: stored.append(df) or store(s, df))
    df = jobs.item_interactions(spark, sf_small)
    df.collect()
    assert scans(df) + sum(map(scans, stored)) <= 3
