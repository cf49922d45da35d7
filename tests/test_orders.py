"""Refund ledger, baskets, path lengths and landed months (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from clickmart.operators import attribution, orders, quality, star
from clickmart.plans import jobs
from clickmart.plans.data import ShopData
from clickmart.sources.raw import RAW_EVENT_SCHEMA


def raw_event(name, user, at, transaction=None, items=()):
    return {"event_date": "20251001", "event_name": name, "event_timestamp": at,
            "user_pseudo_id": user, "platform": "WEB", "event_params": [],
            "ecommerce": {"transaction_id": transaction}, "items": list(items)}


def bought(item, revenue=None):
    return {"item_id": item, "item_name": f"name {item}", "item_revenue_in_usd": revenue}


def test_refund_ledger(spark):
    rows = [
        raw_event("purchase", "u", 1_000_000, "T1", [bought("a", 10.0), bought("b", None)]),
        raw_event("purchase", "u", 1_000_000, "T1", [bought("a", 10.0), bought("b", None)]),
        raw_event("Purchase", "u", 2_000_000, "T1", [bought("a", 99.0)]),
        raw_event("refund", "u", 3_000_000, "T1", [{"item_id": "a", "item_refund_in_usd": 4.5}]),
        raw_event("refund", "u", 4_000_000, "T1", [{"item_id": "a", "item_refund_in_usd": 7.0}]),
        raw_event("refund", "v", 5_000_000, "T9", [{"item_id": "a", "item_refund_in_usd": 1.0}]),
        raw_event("purchase", None, 6_000_000, " ", []),
        raw_event("view_item", "u", 7_000_000, "T1", [bought("a", 5.0)]),
    ]
    got = orders.order_refund_ledger(spark.createDataFrame(rows, RAW_EVENT_SCHEMA)).collect()
    by_id = {r.order_id: tuple(r)[1:] for r in got}
    assert by_id.pop("T1") == (dt.datetime(1970, 1, 1, 0, 0, 1), "u", 2, Decimal("10.000"),
                               Decimal("11.500"), Decimal("-1.500"))
    assert by_id.pop("T9") == (None, None, 0, Decimal("0.000"), Decimal("1.000"),
                               Decimal("-1.000"))
    (key, value), = by_id.items()
    assert len(key) == 32 and value[1:] == (None, 1, *[Decimal("0.000")] * 3)


def test_items_bought_together(spark):
    rows = [raw_event("purchase", "u", 1, "T", [bought("a"), bought("b"), bought("a")]),
            raw_event("purchase", "u", 1, "T", [bought("b"), bought("(not set)")]),
            raw_event("purchase", "u", 2, "T", [bought("a"), bought("c"), bought("b")]),
            raw_event("PURCHASE", "v", 3, "T", [bought("a"), bought(" ")]),
            raw_event("purchase", "v", 4, "T", [bought(None)])]
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    got = orders.items_bought_together(star.explode_event_items(
        raw.filter("lower(event_name) = 'purchase'")), star.build_items(raw))
    assert sorted(map(tuple, got.collect())) == [
        ("a", "b", "name a", "name b", 2, 3, 2, 2 / 3, 2 / 3, 1.0, 1.0),
        ("a", "c", "name a", "name c", 1, 3, 1, 1 / 3, 1 / 3, 1.0, 1.0),
        ("b", "c", "name b", "name c", 1, 2, 1, 1 / 3, 0.5, 1.0, 1.5)]


def test_session_path_lengths_equal_pairing_every_session(spark, sf_small):
    data = ShopData(spark, sf_small)
    clean = lambda x: (x or "").strip(" ").lower() or "(not set)"
    starts = defaultdict(list)
    for s in data.sessions.collect():
        starts[s.user_id].append((s.session_start_timestamp, clean(s.session_source),
                                  clean(s.session_medium)))
    want = defaultdict(list)
    for p in {(c.purchase_id, c.user_id, c.purchase_timestamp) for c in data.conversions.collect()}:
        path = [s for s in starts[p[1]] if s[0] < p[2]] if p[1] is not None else []
        for channel in {s[1:] for s in path} or {(None, None)}:
            ages = [p[2] - s[0] for s in path if s[1:] == channel]
            want[len(path), *channel].append((
                len(ages), sum(a <= dt.timedelta(days=29) for a in ages),
                max(ages) / dt.timedelta(days=1) if ages else None))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in
           attribution.session_path_lengths(data.conversions, data.sessions).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        purchases, sessions, recent, days = got[key]
        assert (purchases, sessions, recent) == (
            len(rows), sum(r[0] for r in rows), sum(r[1] for r in rows))
        assert days == (pytest.approx(median(r[2] for r in rows)) if key[0] else None)


def test_landed_months_hold_every_event(spark, sf_small):
    rows = lambda df: Counter(map(str, df.collect()))
    landed = jobs.read_landed_months(spark, sf_small)
    assert rows(landed.drop("batch_month")) == rows(ShopData(spark, sf_small).events)
    month = landed.agg({"batch_month": "min"}).first()[0]
    assert (jobs.read_landed_months(spark, sf_small, [month]).count()
            == landed.filter(landed.batch_month == month).count())
    with pytest.raises(ValueError, match="1999-01-01"):
        jobs.read_landed_months(spark, sf_small, [dt.date(1999, 1, 1)])


def test_contract_tells_misplaced_columns(spark):
    contract = quality.MartContract(columns=(("a", "int"), ("b", "int")))
    rows = spark.createDataFrame([(1, 2)], "b int, a int")
    assert {(r.kind, r.column_name) for r in quality.enforce_contract(rows, contract).collect()} == {
        ("column_order", "a"), ("column_order", "b")}
    assert quality.enforce_contract(rows.select("a", "b"), contract).isEmpty()
