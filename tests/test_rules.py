"""Consistency rules on small tables, each holding rows that keep and rows that break them."""

from __future__ import annotations

import datetime as dt

from clickmart.operators import quality
from clickmart.plans import suite

DAY = dt.date(2025, 12, 31)

# Table: (schema, rows). The comment names what each row breaks.
TABLES = {
    "user_orders": ("device_category string", [("mobile",), (None,), ("Mobile",), ("tv",)]),  # 2 devices
    "purchase_touchpoints": ("purchase_id string", [("a",), ("a",), ("lost",), ("lost",), (None,)]),
    "conversion_events": ("purchase_id string", [("a",), ("b",)]),
    "acquisition_device_cohorts": (
        "acquisition_device string, orders int, purchasers int, total_revenue double",
        [("mobile", 2, 2, 1.0), ("tv", 1, 1, 1.0),  # device
         ("mobile", 1, 2, 1.0),  # more purchasers than orders
         ("mobile", 1, 1, 0.0), ("mobile", 0, 0, 5.0)]),  # revenue
    "user_device_segments": ("dominant_device string", [("desktop",), ("",)]),  # device
    "campaign_performance": ("total_revenue double, total_users int, converting_users int", [
        (0.0, 1, 0), (2.0, 1, 1), (0.0, 1, 2),  # more converting than all
        (2.0, 1, 0), (-1.0, 1, 1)]),  # revenue
    "first_touch_ltv": (
        "average_ltv_by_channel double, total_purchase_value_from_cohort double, acquired_customers int",
        [(2.0, 4.0, 2), (2.005, 4.0, 2), (0.0, 0.0, 0), (2.5, 4.0, 2)]),  # the last mean
    "rfm": ("recency int, frequency int, monetary double, as_of_date date, max_purchase_date date", [
        (0, 1, 1.0, DAY, DAY), (-1, 1, 1.0, DAY, DAY + dt.timedelta(1)),  # negative
        (5, 1, 1.0, DAY, DAY)]),  # recency
    "rfm_scoring": ("rfm_segment string", [("champions",), ("other",)]),  # segment
    "engagement_intensity": ("event_count_last_30d int, user_sessions_last_30d int",
                             [(3, 3), (None, 1), (1, 2)]),  # the last
    "item_interactions": ("abandoned_cart_value_last_30d double", [(0.0,), (None,), (-0.5,)]),
    "first_touch_attribution": ("purchase_id string, user_id string",
                                [("a", "u"), ("a", "v"), ("b", "u"), ("b", "u"), ("b", "u")]),
    "last_touch_attribution": ("purchase_id string, user_id string", [("a", "u"), ("b", "u")]),
}
WANT = {
    ("user_orders", "device_accepted"): ("error", 2),
    ("purchase_touchpoints", "purchase_linked"): ("error", 2),
    ("acquisition_device_cohorts", "device_accepted"): ("error", 1),
    ("acquisition_device_cohorts", "orders_exceed_purchasers"): ("error", 1),
    ("acquisition_device_cohorts", "revenue_matches_orders"): ("warn", 2),
    ("user_device_segments", "device_accepted"): ("error", 1),
    ("campaign_performance", "converting_less_than_total"): ("error", 1),
    ("campaign_performance", "revenue_matches_conversions"): ("warn", 2),
    ("first_touch_ltv", "avg_ltv_calculation_correct"): ("warn", 1),
    ("rfm", "valid_rfm_metrics"): ("error", 1),
    ("rfm", "recency_matches_calculation"): ("warn", 1),
    ("rfm_scoring", "all_customers_segmented"): ("warn", 1),
    ("engagement_intensity", "events_per_session_logical"): ("warn", 1),
    ("item_interactions", "abandoned_cart_nonnegative"): ("error", 1),
    ("first_touch_attribution", "confirm_grain"): ("error", 3),
    ("last_touch_attribution", "confirm_grain"): ("error", 0),
}


def test_every_rule_counts_its_violations(spark):
    t = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}
    report = suite.mart_rules(t)
    assert report.columns == ["model", "rule", "severity", "violations"]
    assert {(r.model, r.rule): (r.severity, r.violations) for r in report.collect()} == WANT
    empty = suite.mart_rules({name: df.limit(0) for name, df in t.items()}).collect()
    assert len(empty) == len(WANT) and not any(r.violations for r in empty)


def test_orphans_are_reported(spark):
    users = spark.createDataFrame([("u",)], "user_id string")
    sessions = spark.createDataFrame([("u", 1), ("lost", 2), (None, 3)], "user_id string, ga_session_id long")
    first = spark.createDataFrame([("lost", "a", "b"), ("u", "a", "b")],
                                  "user_id string, session_source string, session_medium string")
    found = quality.check_session_user_links(sessions, first, users).collect()
    assert sorted(map(tuple, found)) == [("acquisition_touchpoints", "lost"), ("user_sessions", "lost")]
    events = spark.createDataFrame([("e1",)], "event_id string")
    purchases = spark.createDataFrame([("e1",), ("gone",)], "purchase_id string")
    orders = spark.createDataFrame([("e1",), ("also gone",)], "event_id string")
    found = quality.check_purchase_event_links(purchases, orders, events).collect()
    assert sorted(map(tuple, found)) == [("conversion_events", "gone"), ("user_orders", "also gone")]
