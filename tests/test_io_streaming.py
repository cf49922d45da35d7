"""Landing, redelivery merges, exports and streams: exact round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickmart.functions import normalize_channel
from clickmart.operators import approx, quality, star
from clickmart.plans import jobs
from clickmart.plans.data import ShopData
from clickmart.sources import sinks
from clickmart.sources.raw import RAW_EVENT_SCHEMA, read_events, table_path
from clickmart.streaming import events as streaming


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_reads_folder_named_by_uri(spark, sf_small, tmp_path):
    folder = tmp_path / "shop_events.parquet"
    raw = read_events(spark, table_path(sf_small, "shop_events"))
    raw.repartition(3).write.parquet(str(folder))
    assert jobs.stream_event_counts(spark, tmp_path.as_uri()).count() > 0


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_round_trip(spark, data_dir, tmp_path, fmt):
    root = os.path.join(data_dir, "sf0.001")
    mart = jobs.last_touch_attribution(spark, root)
    path = str(tmp_path / fmt)
    (sinks.export_csv if fmt == "csv" else sinks.export_json)(mart, path)
    back = sinks.read_export(spark, path, fmt, mart.schema)
    if fmt == "csv":
        mart = mart.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                            if t == "string" else F.col(c) for c, t in mart.dtypes])
    assert _same(back, mart)


def _split_into_files(spark, raw, folder, parts):
    raw.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_streams_survive_restart(spark, sf_small, tmp_path):
    raw = read_events(spark, table_path(sf_small, "shop_events"))
    staged = str(tmp_path / "staged")
    files = _split_into_files(spark, raw, staged, 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    sink, ckpt = str(tmp_path / "flat"), str(tmp_path / "flat_ckpt")
    store, sckpt = str(tmp_path / "sess"), str(tmp_path / "sess_ckpt")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(os.path.join(staged, f), incoming / f)
        src = streaming.read_event_stream(spark, str(incoming), max_files_per_trigger=1)
        streaming.flatten_stream(src, sink, ckpt)
        src = streaming.read_event_stream(spark, str(incoming), max_files_per_trigger=1)
        streaming.session_rollup_stream(src, store, sckpt)
        if batch == files[:2]:
            assert streaming.compact_partials(spark, store,
                                              streaming.latest_sessions_combine) == 1
    assert _same(spark.read.parquet(sink), star.flatten_events(raw))
    sessions = streaming.latest_sessions(streaming.read_partials(spark, store))
    assert _same(sessions, ShopData(spark, sf_small).sessions)


def test_approx_within_bounds(spark, data_dir):
    d = ShopData(spark, os.path.join(data_dir, "sf0.01"))
    est = approx.approx_daily_active_users(d.events)
    exact = (d.events.filter(F.col("user_id").isNotNull())
             .groupBy("event_date", normalize_channel("source").alias("source"),
                      normalize_channel("medium").alias("medium"))
             .agg(F.count_distinct("user_id").alias("n")))
    j = est.join(exact, ["event_date", "source", "medium"], "full").collect()
    for r in j:
        assert r.n is not None and r.approx_users is not None
        assert abs(r.approx_users - r.n) <= max(0.05 * r.n, 2 if r.n < 40 else 0)


def test_schema_drift_default_is_empty(spark, sf_small):
    df = spark.read.parquet(table_path(sf_small, "shop_events"))
    assert quality.schema_drift(df.schema, RAW_EVENT_SCHEMA) == []
    assert quality.check_source_freshness(
        df, __import__("datetime").datetime(2026, 1, 1, 12)).first().status in ("pass", "warn", "error")


def test_export_to_warehouse_through_a_connector_format(spark, sf_small, tmp_path):
    d = ShopData(spark, sf_small)
    tables = {"users": d.users, "last_touch_attribution":
              jobs.last_touch_attribution(spark, sf_small)}
    written = sinks.export_to_warehouse(tables, "parquet", {"path": str(tmp_path / "{table}")})
    assert written == ["users", "last_touch_attribution"]
    for name, df in tables.items():
        assert _same(spark.read.parquet(str(tmp_path / name)), df)


def test_stream_dedup_shuffles_text(spark, sf_small, tmp_path):
    src = streaming.read_event_stream(spark, table_path(sf_small, "shop_events"))
    query = streaming.dedup_stream(src, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    shuffled = query._jsq.explainInternal(False).split("Exchange", 1)[1]
    assert "AS event_params_json" in shuffled
