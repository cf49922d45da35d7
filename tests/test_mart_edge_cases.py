"""Mart semantics on tiny hand-built inputs (browser ids are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from clickmart.operators import segments, star
from clickmart.sources.raw import RAW_EVENT_SCHEMA

T = dt.datetime(2025, 12, 30, 12, 0, 0)


@pytest.fixture(scope="module")
def flat_schema(spark):
    return star.flatten_events(spark.createDataFrame([], RAW_EVENT_SCHEMA)).schema


def events(spark, schema, rows):
    names = schema.fieldNames()
    full = []
    for i, r in enumerate(rows):
        d = dict.fromkeys(names)
        d.update(event_id=f"e{i:03d}", event_date=r["event_timestamp"].date())
        d.update(r)
        full.append(Row(**{n: d[n] for n in names}))
    return spark.createDataFrame(full, schema)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(f"o{i}", dt.datetime.combine(d, dt.time()), u, s, dev, float(rev), 1, 1)
         for i, (u, d, s, dev, rev) in enumerate(rows)],
        "event_id string, order_date timestamp_ntz, user_id string, ga_session_id bigint, "
        "device_category string, revenue double, total_items bigint, distinct_products bigint")


def test_rfm_lapsed_buyer(spark):
    latest = dt.date(2025, 12, 31)
    o = _orders(spark, [("old", latest - dt.timedelta(days=365), 1, "mobile", 9),
                        ("new", latest, 2, "mobile", 4)])
    r = {x.user_id: x for x in segments.rfm(o).collect()}
    assert (r["old"].recency, r["old"].frequency, r["old"].monetary) == (365, 0, Decimal("0.000"))


def test_rfm_labels_with_best_getting_one(spark):
    rfm = spark.createDataFrame(
        [(dt.date(2025, 12, 31), f"u{i}", i, 10 - i, Decimal(100 - 10 * i), dt.date(2025, 12, 1))
         for i in range(5)],
        "as_of_date date, user_id string, recency int, frequency int, monetary decimal(18,3), "
        "max_purchase_date date")
    r = {x.user_id: x.rfm_segment for x in segments.rfm_scoring(rfm).collect()}
    assert r["u0"] == "hibernating" and r["u4"] == "champions"
    five = {x.user_id: x.rfm_segment for x in segments.rfm_scoring(rfm, best_is_five=True).collect()}
    assert five["u0"] == "champions" and five["u4"] == "hibernating"


def test_device_segments_use_dominant_device_only(spark):
    d = dt.date(2025, 12, 1)
    o = _orders(spark, [("u", d, 1, "mobile", 5), ("u", d, 2, "mobile", 5), ("u", d, 3, "desktop", 100)])
    r = segments.user_device_segments(o).first()
    assert (r.dominant_device, r.total_revenue, r.spend_quartile) == ("mobile", Decimal("10.000"), 1)
    assert r.segment_name == "mobile - Q1 (Top Spenders)"


def test_cohort_month_boundary(spark):
    s = spark.createDataFrame(
        [(u, 1, dt.datetime(2025, 1, 31, 20), "mobile") for u in ("a", "b")],
        "user_id string, ga_session_id bigint, session_start_timestamp timestamp_ntz, "
        "device_category string")
    o = _orders(spark, [("a", dt.date(2025, 2, 1), 1, "mobile", 10)])
    r = sorted(segments.acquisition_device_cohorts(s, o).collect(),
               key=lambda x: (x.months_since_acquisition is None, x.months_since_acquisition))
    assert [(x.months_since_acquisition, x.orders, x.purchasers) for x in r] == [(1, 1, 1), (None, 0, 0)]
