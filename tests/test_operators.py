"""Operator edge cases on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.functions import (
    hours_crossed,
    money,
    money_per,
    normalize_channel,
    seconds_crossed,
)
from clickmart.functions.components import connected_components
from clickmart.operators import attribution, entities, quality
from clickmart.operators.identity import stitch_user_identities

T0 = dt.datetime(2025, 11, 1, 12, 0, 0)


def test_normalize_channel(spark):
    df = spark.createDataFrame([(" Google ",), ("",), (None,), ("  ",), ("Email",)], "c string")
    got = [r[0] for r in df.select(normalize_channel("c")).collect()]
    assert got == ["google", "(not set)", "(not set)", "(not set)", "email"]


def test_boundaries_crossed(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 59), dt.datetime(2025, 1, 1, 11, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(hours_crossed("a", "b").alias("h"), seconds_crossed("a", "b").alias("s")).first()
    assert (r.h, r.s) == (1, 120)


def test_purchase_touchpoints_window_edges(spark):
    day29 = dt.timedelta(days=29)
    sessions = spark.createDataFrame([
        ("u", 1, T0 - day29 - dt.timedelta(microseconds=1), "a", "x"),
        ("u", 2, T0 - day29, "b", "y"),
        ("u", 3, T0, "c", "z"),
        ("v", 4, T0 - dt.timedelta(days=1), "d", "w"),
    ], "user_id string, ga_session_id bigint, session_start_timestamp timestamp_ntz, "
       "session_source string, session_medium string")
    conversions = spark.createDataFrame([
        ("p1", "u", 3, T0, 10.0), ("p1", "u", 3, T0, 10.0),
        ("p2", None, 9, T0, 5.0), ("p3", "w", 1, T0, 1.0),
    ], "purchase_id string, user_id string, ga_session_id bigint, purchase_timestamp timestamp_ntz, "
       "purchase_revenue double")
    got = entities.purchase_touchpoints(conversions, sessions).collect()
    p1 = [r for r in got if r.purchase_id == "p1"]
    assert len(p1) == 2 and {r.touchpoint_source for r in p1} == {"b"}
    assert [r.touchpoint_timestamp for r in got if r.purchase_id in ("p2", "p3")] == [None, None]


def test_last_touch_skips_invalid_and_breaks_ties(spark):
    tp = spark.createDataFrame([
        ("p", "u", T0, T0 - dt.timedelta(hours=2), "google", "cpc"),
        ("p", "u", T0, T0 - dt.timedelta(hours=1), "mail", "email"),
        ("p", "u", T0, T0 - dt.timedelta(hours=1), "bing", "cpc"),
        ("p", "u", T0, T0 - dt.timedelta(minutes=5), "(direct)", "(none)"),
        ("q", "u", T0, T0 - dt.timedelta(hours=1), "(direct)", "(none)"),
    ], "purchase_id string, user_id string, purchase_timestamp timestamp_ntz, "
       "touchpoint_timestamp timestamp_ntz, touchpoint_source string, touchpoint_medium string")
    conv = spark.createDataFrame([("p", 12.5), ("p", 12.5), ("q", 3.0)],
                                 "purchase_id string, purchase_revenue double")
    last = attribution.last_touch_attribution(tp, conv).collect()
    first = attribution.first_touch_attribution(tp, conv).collect()
    assert [r.touchpoint_source for r in last] == ["bing", "bing"]
    assert [r.touchpoint_source for r in first] == ["google", "google"]


def test_conversions_and_orders_without_items(spark):
    events = spark.createDataFrame([
        ("e1", "purchase", "u", 1, "desktop", dt.date(2025, 11, 1), T0),
        ("e2", "Purchase", "u", 1, "desktop", dt.date(2025, 11, 1), T0),
    ], "event_id string, event_name string, user_id string, ga_session_id bigint, "
       "device_category string, event_date date, event_timestamp timestamp_ntz")
    items = spark.createDataFrame([], "event_id string, item_id string, quantity bigint, "
                                      "item_revenue_in_usd double")
    c = {r.purchase_id: r for r in entities.conversion_events(events, items).collect()}
    o = entities.user_orders(events, items).collect()
    assert set(c) == {"e1", "e2"} and c["e1"].purchase_revenue == 0.0
    assert c["e1"].distinct_item_count == 0
    assert [(r.event_id, r.revenue, r.total_items, r.distinct_products) for r in o] == [
        ("e1", 0.0, 1, 0)]


def test_connected_components_follow_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(90, 91), (91, 90), (7, 7), (None, 3)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 91: 90}


def test_shared_logins_make_one_person(spark):
    # Browser ids and logins are made up for the test.
    rows = [("b4", "L3"), ("b3", "L3"), ("b3", "L2"), ("b2", "L2"), ("b2", "L1"), ("b1", "L1"),
            ("b9", "L9"), ("b5", None), (None, "L1")]
    got = stitch_user_identities(spark.createDataFrame(rows, "user_pseudo_id string, user_id string"))
    assert {tuple(r) for r in got.collect()} == {
        *((f"b{i}", "b1", 4, 3) for i in range(1, 5)), ("b9", "b9", 1, 1), ("b5", "b5", 1, 0)}


def test_average_amounts_are_rounded_once(spark):
    rows = [("10.51", 1001, "0.010"), ("-10.51", 1001, "-0.010"), ("10", 4, "2.500"),
            ("0.001", 2, "0.001"), ("-0.001", 2, "-0.001"), ("5", 0, None), (None, 3, None)]
    df = spark.createDataFrame(rows, "total string, n int, want string")
    got = df.select(money_per(money("total"), "n").cast("string").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_bucket_order_matches_brute_force(spark):
    rows = [("d", f"u{i}", q, float(v)) for i, (q, v) in enumerate(
        [(1, 10), (1, 3), (4, 5), (4, 1), (2, 7), (4, 12)])] + [(None, "n", 1, 0.0)]
    df = spark.createDataFrame(rows, "dominant_device string, user_id string, "
                                     "spend_quartile int, total_revenue double")
    got = sorted(quality.check_bucket_order(df, "dominant_device", "spend_quartile",
                                            "total_revenue", "user_id").collect())
    want = sorted((b[1], a[1], a[0]) for a in rows for b in rows
                  if a[0] is not None and a[0] == b[0] and a[2] == 1 and b[2] == 4 and b[3] > a[3])
    assert [tuple(r) for r in got] == want


def test_enforce_contract_reports_shape_and_data(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2)], "k string, v int")
    contract = quality.MartContract(columns=(("k", "string"), ("v", "bigint"), ("w", "string")),
                                    not_null=("k", "v"), unique=(("k",),))
    got = {(r.kind, r.column_name) for r in quality.enforce_contract(df, contract).collect()}
    assert got == {("type_mismatch", "v"), ("missing_column", "w"), ("null_value", "k"),
                   ("null_value", "v"), ("duplicate_value", "k")}


def test_check_expression_null_passes(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x int")
    assert quality.check_expression(df, F.col("x") > 0).count() == 1


def test_results_do_not_depend_on_input_partitioning(spark, sf_small):
    from clickmart.plans.data import ShopData
    base = ShopData(spark, sf_small)
    shuffled = ShopData(spark, sf_small, raw=base.raw.repartition(7, "event_name"))
    for name in ("sessions", "conversions", "orders", "touchpoints"):
        a, b = getattr(base, name), getattr(shuffled, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    a = attribution.last_touch_attribution(base.touchpoints, base.conversions)
    b = attribution.last_touch_attribution(shuffled.touchpoints, shuffled.conversions)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_checks_fire_on_corrupted_rows(spark):
    # Deliberately corrupted orders, purchases and sessions, made up for the test.
    orders = spark.createDataFrame(
        [("o1", -1.0, 1, 1), ("o2", 5.0, 0, 0), ("o3", 5.0, 1, 2), ("ok", 5.0, 2, 1)],
        "event_id string, revenue double, total_items bigint, distinct_products bigint")
    conv = spark.createDataFrame([("p1", -2.0, 0), ("p2", 1.0, -1), ("p3", None, None)],
                                 "purchase_id string, purchase_revenue double, distinct_item_count bigint")
    rules = sorted((r.rule, r.id) for r in quality.check_order_rules(orders, conv).collect())
    assert rules == [("item_count_negative", "p2"), ("products_exceed_units", "o3"),
                     ("purchase_revenue_negative", "p1"), ("revenue_negative", "o1"),
                     ("units_below_one", "o2")]
    sessions = spark.createDataFrame([("u", 1, "phone"), ("u", 1, "mobile"), ("v", None, None)],
                                     "user_id string, ga_session_id bigint, device_category string")
    report = {r.check: (r.violations, r.status) for r in quality.run_checks([
        ("grain", "s", "error", quality.check_unique(sessions, ["user_id", "ga_session_id"],
                                                      skip_nulls=False)),
        ("devices", "s", "warn", quality.check_device_values(sessions)),
        ("clean", "s", "error", quality.check_not_null(sessions, "user_id")),
    ]).collect()}
    assert report == {"grain": (1, "error"), "devices": (1, "warn"), "clean": (0, "pass")}
    funnel = spark.createDataFrame([("a", "b", 5, 6, 1, 1, 1, 1), ("c", "d", 0, 0, 0, 0, 0, 0)],
                                   "source string, medium string, " + ", ".join(
                                       f"{c} int" for c in quality.FUNNEL_STEPS))
    bad = sorted((r.rule, r.source) for r in quality.check_funnel_monotonic(funnel).collect())
    assert bad == [("funnel_logic_valid", "a"), ("has_data", "c")]


def test_schema_drift_reports_deepest_paths():
    from pyspark.sql.types import ArrayType, StringType, StructField, StructType

    from clickmart.sources.raw import RAW_EVENT_SCHEMA

    def swap(struct, name, new):
        return StructType([new if f.name == name else f for f in struct.fields])

    items = RAW_EVENT_SCHEMA["items"].dataType.elementType
    device = RAW_EVENT_SCHEMA["device"].dataType
    web = device["web_info"].dataType
    geo = RAW_EVENT_SCHEMA["geo"].dataType
    actual = swap(RAW_EVENT_SCHEMA, "items", StructField("items", ArrayType(
        swap(items, "price", StructField("price", StringType())))))
    wider_web = StructType(web.fields + [StructField("extra", StringType())])
    new_device = swap(device, "web_info", StructField("web_info", wider_web))
    actual = swap(actual, "device", StructField("device", new_device))
    actual = swap(actual, "geo", StructField("geo", StructType(
        [f for f in geo.fields if f.name != "city"])))
    got = sorted(quality.schema_drift(actual, RAW_EVENT_SCHEMA))
    assert got == [("device.web_info.extra", "added", None, "string"),
                   ("geo.city", "missing", "string", None),
                   ("items.price", "retyped", "double", "string")]


def test_one_pass_rollup_matches_star_rollup_on_uneven_copies(spark):
    from pyspark.sql import Row

    from clickmart.operators import star
    from clickmart.plans.data import ShopData
    from clickmart.sources.raw import RAW_EVENT_SCHEMA
    names = RAW_EVENT_SCHEMA.fieldNames()
    item = {f: None for f in RAW_EVENT_SCHEMA["items"].dataType.elementType.fieldNames()}

    def raw_row(ts, name, items, sid):
        d = dict.fromkeys(names)
        d.update(event_date="20251101", event_timestamp=ts, event_name=name, platform="WEB",
                 user_pseudo_id="b1", items=items,
                 event_params=[Row(key="ga_session_id", value=Row(string_value=None,
                                                                  int_value=sid,
                                                                  double_value=None))])
        return Row(**{n: d[n] for n in names})
    with_item = [Row(**{**item, "item_id": "i1", "item_revenue_in_usd": 10.0})]
    rows = [raw_row(1762000000000000, "purchase", with_item, 1),
            raw_row(1762000000000000, "purchase", None, 2),
            raw_row(1762000000000001, "Purchase", [], 3),
            raw_row(1762000000000002, "purchase", [Row(**item)], 4)]
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    d = ShopData(spark, "unused", raw=raw)
    events, items = star.flatten_events(raw), star.explode_event_items(raw)
    for got, want in [(d.conversions, entities.conversion_events(events, items)),
                      (d.orders, entities.user_orders(events, items))]:
        assert sorted(got.collect()) == sorted(want.collect())
    revenue = sorted(r.purchase_revenue for r in d.conversions.collect())
    assert revenue == [0.0, 0.0, 20.0, 20.0]
