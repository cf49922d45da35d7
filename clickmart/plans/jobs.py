"""One job per published query: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the raw tables as ``<name>.parquet``. Each job
reads the raw export, derives what it needs through :class:`ShopData` and
returns a lazy DataFrame; the caller decides whether to collect, write or
count it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import latest_value
from clickmart.functions.reports import in_turn
from clickmart.operators import (
    approx,
    attribution,
    channels,
    features,
    funnels,
    identity,
    learning,
    markov,
    orders,
    quality,
    recommend,
    segments,
    star,
)
from clickmart.operators import entities
from clickmart.plans import bronze, marts, refresh, suite, summaries
from clickmart.plans.data import ShopData
from clickmart.session import checkpoint_dir
from clickmart.sources import landing, sinks, warehouse
from clickmart.sources.raw import RAW_EVENT_SCHEMA, read_events, table_path
from clickmart.streaming import events


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Flat event fact: one row per raw event with its derived id."""
    return ShopData(spark, root).events


def explode_event_items(spark: SparkSession, root: str) -> DataFrame:
    """Event-item fact: one row per line item occurrence."""
    return ShopData(spark, root).items


def build_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: browser id and earliest first touch."""
    return ShopData(spark, root).users


def build_items(spark: SparkSession, root: str) -> DataFrame:
    """Item dimension: one attribute set per item id."""
    return ShopData(spark, root).item_dim


def item_revenue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Line items with a price and with a computable line value."""
    return star.item_revenue_coverage(ShopData(spark, root).items)


def profile_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Rows, time span, earliest shard and event names per batch month."""
    return star.profile_events(ShopData(spark, root).raw)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions keyed by browser and supplied session id."""
    return ShopData(spark, root).sessions


def conversion_events(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events with item revenue and distinct products."""
    return ShopData(spark, root).conversions


def user_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order headers from purchase events."""
    return ShopData(spark, root).orders


def acquisition_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition channel per browser, preferring non-direct sessions."""
    return ShopData(spark, root).acquisition


def acquisition_touchpoints_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Channel of each browser's earliest session, direct or not."""
    return entities.acquisition_touchpoints(ShopData(spark, root).sessions,
                                            prefer_non_direct=False)


def purchase_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase paired with the browser's sessions of the prior 29 days."""
    return ShopData(spark, root).touchpoints


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Whole purchase revenue credited to the earliest valid touch."""
    d = ShopData(spark, root)
    return attribution.nearest_touch_attribution(d.purchases, d.sessions, latest=False)


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Whole purchase revenue credited to the latest valid touch."""
    d = ShopData(spark, root)
    return attribution.nearest_touch_attribution(d.purchases, d.sessions, latest=True)


def multi_touch_paths(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per ordered path of valid touches."""
    d = ShopData(spark, root)
    return attribution.multi_touch_paths(d.touchpoints, d.conversions)


def linear_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Revenue split equally over each purchase's valid touches, per channel."""
    d = ShopData(spark, root)
    return attribution.linear_touch_attribution(d.touchpoints, d.conversions)


def attribution_comparison(spark: SparkSession, root: str) -> DataFrame:
    """First-touch against last-touch credit per normalised channel."""
    d = ShopData(spark, root)
    return attribution.attribution_comparison(
        attribution.nearest_touch_attribution(d.purchases, d.sessions, latest=False),
        attribution.nearest_touch_attribution(d.purchases, d.sessions, latest=True))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per funnel step by channel, 30 days before the latest shard date."""
    return funnels.conversion_funnel(ShopData(spark, root).events)


def conversion_funnel_strict(spark: SparkSession, root: str) -> DataFrame:
    """The session funnel with purchase also requiring shipping and payment."""
    return funnels.conversion_funnel(ShopData(spark, root).events, strict=True)


def funnel_kpis(spark: SparkSession, root: str) -> DataFrame:
    """User-level funnel rates over the latest 30 days."""
    return funnels.funnel_kpis(ShopData(spark, root).events)


def first_touch_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime purchase value per acquisition channel."""
    d = ShopData(spark, root)
    return channels.first_touch_ltv(d.acquisition, d.conversions)


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and buyers per session channel, orders matched by session id."""
    d = ShopData(spark, root)
    return channels.campaign_performance(d.sessions, d.conversions)


def campaign_performance_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Campaign performance matching orders by browser and session id."""
    d = ShopData(spark, root)
    return channels.campaign_performance(d.sessions, d.conversions, per_user_sessions=True)


def purchase_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, buyers, units and revenue by channel and device."""
    d = ShopData(spark, root)
    return channels.purchase_summary_daily(d.orders, d.sessions)


def channel_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Return on ad spend and cost per acquisition per channel."""
    d = ShopData(spark, root)
    return channels.channel_efficiency(
        attribution.nearest_touch_attribution(d.purchases, d.sessions, latest=True), d.ad_spend)


def landing_page_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, bounces, conversions and revenue per landing page."""
    d = ShopData(spark, root)
    return channels.landing_page_performance(d.sessions, d.conversions)


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, buyers and revenue per session country."""
    d = ShopData(spark, root)
    return channels.country_revenue(d.sessions, d.conversions)


def daily_site_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily users, sessions, purchases, revenue and conversion rate."""
    d = ShopData(spark, root)
    return channels.daily_site_kpis(d.events, d.conversions)


def acquisition_device_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and purchasers by acquisition device, month and age."""
    d = ShopData(spark, root)
    return segments.acquisition_device_cohorts(d.sessions, d.orders)


def user_device_segments(spark: SparkSession, root: str) -> DataFrame:
    """Dominant ordering device and spend quartile per buyer."""
    return segments.user_device_segments(ShopData(spark, root).orders)


def rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return segments.rfm(ShopData(spark, root).orders)


def rfm_scoring(spark: SparkSession, root: str) -> DataFrame:
    """RFM quintile scores (best get 1) and segment labels."""
    return segments.rfm_scoring(segments.rfm(ShopData(spark, root).orders))


def rfm_scoring_five_best(spark: SparkSession, root: str) -> DataFrame:
    """RFM quintile scores with 5 for the best, and segment labels."""
    return segments.rfm_scoring(segments.rfm(ShopData(spark, root).orders), best_is_five=True)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active browsers by first-visit month and months since."""
    return segments.cohort_retention(ShopData(spark, root).sessions)


def engagement_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per-user recency and activity over the latest 30 days."""
    d = ShopData(spark, root)
    return features.engagement_intensity(d.users, d.sessions, d.events)


def _item_interactions(d: ShopData, **options) -> DataFrame:
    return features.interactions_of_lines(d.users, d.lines, d.item_dim,
                                          latest_value(d.events, "event_timestamp"), **options)


def item_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per-user product-interest features over the latest 30 days."""
    return _item_interactions(ShopData(spark, root))


def item_interactions_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Item interest where only the same user's purchase clears a cart."""
    return _item_interactions(ShopData(spark, root), per_user_sessions=True)


def item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Views, carts, purchases, units and revenue per item."""
    d = ShopData(spark, root)
    return features.item_performance(d.named_items, d.events, d.item_dim)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: channel, RFM and device segments, engagement, interest."""
    d = ShopData(spark, root)
    return features.customer_profile(
        d.users, d.acquisition, segments.rfm_scoring(segments.rfm(d.orders)),
        segments.user_device_segments(d.orders),
        features.engagement_intensity(d.users, d.sessions, d.events),
        _item_interactions(d))


# Default reference time of the freshness check: the export's last day at noon UTC.
FRESHNESS_NOW = dt.datetime(2026, 1, 1, 12, 0, 0)


def check_event_id_unique(spark: SparkSession, root: str) -> DataFrame:
    """Derived event ids on several rows: repeats versus colliding events."""
    return quality.check_event_id_unique(ShopData(spark, root).raw)


def check_purchase_grain(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (purchase, user, session) rows among conversions."""
    return quality.check_purchase_grain(ShopData(spark, root).conversions)


def check_touchpoint_grain(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (purchase, touch time, source, medium) touchpoints."""
    return quality.check_touchpoint_grain(ShopData(spark, root).touchpoints)


def check_purchase_event_links(spark: SparkSession, root: str) -> DataFrame:
    """Conversions and orders whose event id is missing from the events."""
    d = ShopData(spark, root)
    return quality.check_purchase_event_links(d.conversions, d.orders, d.events)


def check_session_user_links(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and acquisition rows whose browser is missing from the users."""
    d = ShopData(spark, root)
    return quality.check_session_user_links(d.sessions, d.acquisition, d.users)


def check_device_values(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with a device category outside desktop, mobile and tablet."""
    return quality.check_device_values(ShopData(spark, root).sessions)


def check_order_rules(spark: SparkSession, root: str) -> DataFrame:
    """Orders and purchases breaking the value rules."""
    d = ShopData(spark, root)
    return quality.check_order_rules(d.orders, d.conversions)


def check_funnel_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Funnel rows whose counts rise along the steps or lack item views."""
    return quality.check_funnel_monotonic(conversion_funnel(spark, root))


def check_rate_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Funnel rates outside [0, 1]."""
    return quality.check_rate_bounds(funnel_kpis(spark, root))


def check_rfm_segment_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Fails (one row) when RFM scoring uses fewer than five segment labels."""
    return quality.check_min_distinct(rfm_scoring(spark, root), "rfm_segment", 5)


def check_device_quartile_order(spark: SparkSession, root: str) -> DataFrame:
    """Bottom-quartile buyers outspending top-quartile buyers on one device."""
    return quality.check_bucket_order(user_device_segments(spark, root), "dominant_device",
                                      "spend_quartile", "total_revenue", "user_id")


def check_source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Hours since the newest raw event, as pass, warn or error."""
    return quality.check_source_freshness(ShopData(spark, root).raw, FRESHNESS_NOW)


def check_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields added, missing or retyped against the declared raw schema."""
    return quality.check_schema_drift(
        spark, spark.read.parquet(table_path(root, "shop_events")), RAW_EVENT_SCHEMA)


def enforce_mart_contract(spark: SparkSession, root: str) -> DataFrame:
    """Contract violations of the RFM scoring mart before publishing."""
    return quality.enforce_contract(rfm_scoring(spark, root), quality.RFM_SCORING_CONTRACT)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/clickmart-{name}-{uuid.uuid4().hex}"


def land_event_exports(spark: SparkSession, root: str, start: str | None = None,
                       end: str | None = None, target: str | None = None) -> DataFrame:
    """Land shards in [start, end] as monthly Parquet batches and read them back.

    Nested columns come back as JSON text; ``batch_month`` names the batch.
    """
    target = target or scratch_folder(spark, "landed")
    raw = read_events(spark, table_path(root, "shop_events"), start, end)
    landing.land_batches(spark, raw, target, profile_root=f"{target}_profiles")
    return landing.raw_as_json(landing.read_landed(spark, target))


def read_landed_months(spark: SparkSession, root: str, months: list[dt.date] | None = None,
                       target: str | None = None) -> DataFrame:
    """Flat events of the chosen landed months, so later work can leave the export alone."""
    target = target or scratch_folder(spark, "landed")
    landing.land_batches(spark, ShopData(spark, root).raw, target)
    flat = star.flatten_events(landing.read_months(spark, target, months))
    return flat.withColumn("batch_month", F.trunc("event_date", "month"))


def profile_any_months(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the events, summarize each landed month and profile every run of months."""
    target = target or scratch_folder(spark, "summaries")
    months = landing.land_batches(spark, ShopData(spark, root).raw, f"{target}/events")
    stored = summaries.store_summaries(spark, f"{target}/events", f"{target}/summaries", months)
    return summaries.profile_runs(summaries.read_summaries(stored), months)


def merge_redelivered_shards(spark: SparkSession, root: str,
                             store: str | None = None) -> DataFrame:
    """Land the shop events as a shard store, then upsert re-delivered shards."""
    store = store or scratch_folder(spark, "shards")
    landing.write_shard_store(ShopData(spark, root).raw, store)
    landing.merge_shards(spark, read_events(spark, table_path(root, "event_redeliveries")), store)
    return landing.raw_as_json(landing.read_shard_store(spark, store))


def refresh_marts_after_redelivery(spark: SparkSession, root: str,
                                   target: str | None = None) -> DataFrame:
    """Store sessions, purchases and last-touch credit, merge the re-delivered shards and
    bring the stored tables up to date; the refreshed sessions."""
    target = target or scratch_folder(spark, "refreshed")
    store = f"{target}/events"
    landing.write_shard_store(ShopData(spark, root).raw, store)
    refresh.refresh_attribution(spark, store, f"{target}/marts")
    landing.merge_shards(spark, read_events(spark, table_path(root, "event_redeliveries")), store)
    return refresh.refresh_attribution(spark, store, f"{target}/marts").read("user_sessions")


def publish_mart_releases(spark: SparkSession, root: str, current: int = 2,
                          target: str | None = None) -> DataFrame:
    """Publish the gold marts before and after the redelivery as two releases and compare them."""
    target = target or scratch_folder(spark, "releases")
    store = f"{target}/events"
    landing.write_shard_store(ShopData(spark, root).raw, store)
    releases = [marts.publish_release(spark, landing.read_shard_store(spark, store), target)]
    landing.merge_shards(spark, read_events(spark, table_path(root, "event_redeliveries")), store)
    releases.append(marts.publish_release(spark, landing.read_shard_store(spark, store), target))
    marts.show_release(spark, target, releases[current - 1])
    return marts.compare_releases(spark, target)


def _export(spark: SparkSession, root: str, fmt: str, target: str | None) -> DataFrame:
    mart = last_touch_attribution(spark, root)
    target = target or scratch_folder(spark, f"export-{fmt}")
    if fmt == "csv":
        sinks.export_csv(mart, target)
    else:
        sinks.export_json(mart, target)
    return sinks.read_export(spark, target, fmt, mart.schema)


def export_mart_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the last-touch mart as CSV with headers and read it back."""
    return _export(spark, root, "csv", target)


def export_mart_json(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the last-touch mart as JSON lines and read it back."""
    return _export(spark, root, "json", target)


def export_to_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export star tables and marts for an external warehouse; rows per exported table."""
    target = target or scratch_folder(spark, "warehouse")
    tables = marts.build_tables(spark, ShopData(spark, root).raw, f"{target}/built")
    spark.dataSource.register(warehouse.ManifestSource)
    sinks.export_to_warehouse(tables, warehouse.FORMAT, {"path": f"{target}/export/{{table}}"})
    counts = [warehouse.read_manifest(spark, f"{target}/export/{name}", df.schema)
              .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in tables.items()]
    return in_turn(counts)


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the event files as a stream into a Parquet sink; read the sink."""
    sink, ckpt = _stream_paths(spark, "stream-flatten")
    events.flatten_stream(events.read_event_stream(spark, table_path(root, "shop_events")),
                          sink, ckpt)
    return spark.read.parquet(sink)


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Drop exact repeated raw rows from the stream; read the sink."""
    sink, ckpt = _stream_paths(spark, "stream-dedup")
    events.dedup_stream(events.read_event_stream(spark, table_path(root, "shop_events")),
                        sink, ckpt)
    return spark.read.parquet(sink)


def _partials_job(spark: SparkSession, root: str, name: str, partial, merge) -> DataFrame:
    store, ckpt = _stream_paths(spark, name)
    events.partials_stream(events.read_event_stream(spark, table_path(root, "shop_events")),
                           partial, store, ckpt)
    return merge(events.read_partials(spark, store))


def stream_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, item revenue and buyers per event hour, late rows included."""
    return _partials_job(spark, root, "stream-hourly", events.hourly_revenue_partial,
                         events.hourly_revenue_merge)


def stream_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct browsers per shard date and event name."""
    return _partials_job(spark, root, "stream-counts", events.event_counts_partial,
                         events.event_counts_merge)


def stream_session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sessions maintained from the event stream and upserted per micro-batch."""
    store, ckpt = _stream_paths(spark, "stream-sessions")
    events.session_rollup_stream(
        events.read_event_stream(spark, table_path(root, "shop_events")), store, ckpt)
    return events.latest_sessions(events.read_partials(spark, store))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct browsers per shard date and channel."""
    return approx.approx_daily_active_users(ShopData(spark, root).events)


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated session duration percentiles per device."""
    return approx.approx_session_duration_quantiles(ShopData(spark, root).sessions)


def approx_top_viewed_items(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most viewed items."""
    return approx.approx_top_viewed_items(ShopData(spark, root).raw)


def stitch_user_identities(spark: SparkSession, root: str) -> DataFrame:
    """Browsers linked into persons through shared logins."""
    return identity.stitch_user_identities(ShopData(spark, root).raw)


def markov_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Markov-chain removal-effect attribution per channel."""
    d = ShopData(spark, root)
    return markov.markov_channel_attribution(spark, d.sessions, d.conversions)


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a purchase in the final seven days, per user."""
    return learning.purchase_propensity(ShopData(spark, root).events)


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means behavioural clusters of buyers."""
    d = ShopData(spark, root)
    return learning.customer_clusters(
        segments.rfm(d.orders), features.engagement_intensity(d.users, d.sessions, d.events))


def build_bronze_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Gate the star tables and write those whose gates pass; the gate report."""
    return bronze.build_bronze_star(spark, ShopData(spark, root).raw,
                                    target or scratch_folder(spark, "star"), strict=False)


def build_marts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild and publish every entity and mart; rows per model."""
    return marts.build_marts(spark, ShopData(spark, root).raw,
                             target or scratch_folder(spark, "marts"))


def run_quality_suite(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and publish star, silver and gold tables, then run the declared
    checks over the stored tables, one row per check."""
    tables = marts.build_tables(spark, ShopData(spark, root).raw,
                          target or scratch_folder(spark, "suite"))
    return suite.quality_suite(tables)


def check_mart_rules(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows of built entities and marts that break their consistency rules."""
    return suite.mart_rules(marts.build_tables(spark, ShopData(spark, root).raw,
                                               target or scratch_folder(spark, "rules")))


def time_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and median days and sessions to first purchase per acquisition channel."""
    d = ShopData(spark, root)
    return channels.time_to_first_purchase(d.acquisition, d.sessions, d.conversions)


def redelivery_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped, added and channel fixes per re-delivered shard."""
    return quality.redelivery_diff(ShopData(spark, root).raw,
                                   read_events(spark, table_path(root, "event_redeliveries")))


def checkout_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Checkout sessions without a purchase, and their cart value, by channel and device."""
    d = ShopData(spark, root)
    return funnels.checkout_abandonment(d.raw, d.sessions)


def order_refund_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Gross, refunded and net revenue of every order."""
    return orders.order_refund_ledger(ShopData(spark, root).raw)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items bought in the same purchase, with support, confidence and lift."""
    d = ShopData(spark, root)
    return orders.items_bought_together(d.purchase_items, d.item_dim)


def session_path_lengths(spark: SparkSession, root: str, lookback_days: int = 29) -> DataFrame:
    """Sessions before a purchase by channel, to size the lookback of touch attribution."""
    d = ShopData(spark, root)
    return attribution.session_path_lengths(d.conversions, d.sessions, lookback_days)


def recommend_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Items that each browser may want next, without those that it bought."""
    return recommend.recommend_items(ShopData(spark, root).named_items, k=k)
