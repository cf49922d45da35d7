"""Silver entities: sessions, conversions, orders and touchpoints.

Inputs are the flat star tables (:mod:`clickmart.operators.star`). Every
rollup is a keyed aggregate with partial (map-side) aggregation, so a hot
browser or a large group of repeated rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import (
    DIRECT_MEDIUMS,
    event_id,
    micros_to_timestamp,
    money,
    normalize_channel,
    param_from_array,
    shard_to_date,
)
from clickmart.functions.sqltext import money as money_sql
from clickmart.functions.sqltext import normalized, with_views
from clickmart.operators.star import EXPLODE_EVENT_ITEMS_SQL, FLATTEN_EVENTS_SQL

SESSION_KEY = ("user_id", "ga_session_id")
# Session attributes taken from its earliest event, in tie-break order.
FIRST_EVENT_ATTRIBUTES = ("device_category", "source", "medium", "campaign_name", "page_location")


def user_sessions(events: DataFrame) -> DataFrame:
    """Roll events up to sessions keyed by browser and supplied session id.

    Sessions come from the exported id, not from an inactivity gap; a
    browser's events without an id form one session. Device, channel,
    campaign and landing page come from the earliest event (ties by event id),
    even when NULL there; ``country`` is the greatest non-NULL value. Rows
    tied on time and id (repeats with other fields) resolve to the smallest
    attributes, NULL first, so the pick never depends on row order.
    """
    first = F.min(F.struct("event_timestamp", "event_id", *FIRST_EVENT_ATTRIBUTES))
    return (events.groupBy(*SESSION_KEY)
            .agg(F.min("event_timestamp").alias("session_start_timestamp"),
                 F.max("event_timestamp").alias("session_end_timestamp"),
                 first.alias("f"),
                 F.max("country").alias("country"),
                 F.count(F.lit(1)).alias("event_count"))
            .select(*SESSION_KEY, "session_start_timestamp", "session_end_timestamp",
                    F.col("f.device_category").alias("device_category"),
                    F.col("f.source").alias("session_source"),
                    F.col("f.medium").alias("session_medium"),
                    F.col("f.campaign_name").alias("session_campaign"),
                    F.col("f.page_location").alias("landing_page"),
                    "country", "event_count"))


def _is_purchase_like(c: str = "event_name"):
    return F.lower(F.col(c)) == F.lit("purchase")


def purchase_rollup(events: DataFrame, items: DataFrame,
                    items_are_purchases: bool = False) -> DataFrame:
    """Per purchase event id: its row count and line-item totals.

    Covers every event named ``purchase`` in any letter case. ``k`` is the
    number of event rows sharing the id; item sums are over all item rows of
    the id (repeated events contribute repeated items). Money is summed as
    exact decimals. When ``items_are_purchases`` says the items were already
    restricted to purchase events upstream, the semi-join that restricts
    them here (a scan and a shuffle) is skipped.
    """
    purchases = events.filter(_is_purchase_like())
    heads = purchases.groupBy("event_id").agg(
        F.min("event_name").alias("event_name"),
        F.count(F.lit(1)).alias("k"),
        F.min(F.col("event_date").cast("timestamp_ntz")).alias("order_date"),
        F.min("user_id").alias("user_id"),
        F.min("ga_session_id").alias("ga_session_id"),
        F.min("device_category").alias("device_category"))
    if not items_are_purchases:
        items = items.join(purchases.select("event_id").distinct(), "event_id", "left_semi")
    lines = (items.groupBy("event_id").agg(
                 F.sum(money("item_revenue_in_usd")).alias("item_revenue"),
                 F.sum(F.coalesce(F.col("quantity"), F.lit(1))).alias("item_units"),
                 F.count(F.lit(1)).alias("item_rows"),
                 F.count_distinct("item_id").alias("distinct_items")))
    return heads.join(lines, "event_id", "left")


def purchase_rollup_from_raw(raw: DataFrame) -> DataFrame:
    """:func:`purchase_rollup` computed in one pass over the raw export.

    Purchase rows are exploded with ``posexplode_outer``, so a row without
    items still yields one entry (position NULL). Counting entries at
    position 0 or NULL gives the rows sharing an id; the event-level minima
    and the item totals come from the same aggregation, so the purchase rows
    are scanned and shuffled once.
    """
    sid = param_from_array(F.col("event_params"), "ga_session_id", "int_value")
    rows = (raw.filter(_is_purchase_like())
            .select(event_id().alias("event_id"), "event_name",
                    F.col("user_pseudo_id").alias("user_id"), sid.alias("ga_session_id"),
                    F.col("device.category").alias("device_category"), "event_timestamp",
                    shard_to_date("event_date").cast("timestamp_ntz").alias("order_day"),
                    F.posexplode_outer("items").alias("item_pos", "item")))
    pos = F.col("item_pos")
    return rows.groupBy("event_id").agg(
        F.min("event_name").alias("event_name"),
        F.count_if(pos.isNull() | (pos == 0)).alias("k"),
        F.min("order_day").alias("order_date"),
        F.min(micros_to_timestamp("event_timestamp")).alias("purchase_timestamp"),
        F.min("user_id").alias("user_id"),
        F.min("ga_session_id").alias("ga_session_id"),
        F.min("device_category").alias("device_category"),
        F.sum(money(F.col("item.item_revenue_in_usd"))).alias("item_revenue"),
        F.sum(F.when(pos.isNotNull(), F.coalesce(F.col("item.quantity"), F.lit(1))))
        .alias("item_units"),
        F.count(pos).alias("item_rows"),
        F.count_distinct(F.col("item.item_id")).alias("distinct_items"))


def conversion_events(events: DataFrame, items: DataFrame,
                      rollup: DataFrame | None = None) -> DataFrame:
    """Purchase events with revenue from their line items.

    The name matches case-insensitively, so ``Purchase`` counts; repeated
    rows stay repeated. Revenue is item revenue in USD (NULL as 0) over the
    id's item rows, times the rows sharing the id; a purchase without items
    has revenue 0 and 0 distinct products.
    """
    r = rollup if rollup is not None else purchase_rollup(events, items)
    totals = r.select(
        "event_id",
        (F.coalesce(F.col("item_revenue"), F.lit(0)) * F.col("k")).cast("double")
        .alias("purchase_revenue"),
        F.coalesce(F.col("distinct_items"), F.lit(0)).alias("distinct_item_count"))
    return (events.filter(_is_purchase_like())
            .select(F.col("event_id").alias("purchase_id"), "user_id", "ga_session_id",
                    F.col("event_timestamp").alias("purchase_timestamp"))
            .join(totals.withColumnRenamed("event_id", "purchase_id"), "purchase_id", "left")
            .select("purchase_id", "user_id", "ga_session_id", "purchase_timestamp",
                    F.coalesce("purchase_revenue", F.lit(0.0)).alias("purchase_revenue"),
                    F.coalesce("distinct_item_count", F.lit(0)).cast("bigint")
                    .alias("distinct_item_count")))


def purchases_once(rollup: DataFrame) -> DataFrame:
    """The rows of :func:`conversion_events` with equal ids as one row and their number.

    ``rollup`` comes from :func:`purchase_rollup_from_raw`; an id fixes browser and time.
    """
    revenue = F.coalesce(F.col("item_revenue"), F.lit(0)) * F.col("k")
    return rollup.select(F.col("event_id").alias("purchase_id"), "user_id", "purchase_timestamp",
                         revenue.cast("double").alias("purchase_revenue"), F.col("k").alias("repeats"))


def user_orders(events: DataFrame, items: DataFrame,
                rollup: DataFrame | None = None) -> DataFrame:
    """Order headers, one per purchase event id (name exactly ``purchase``).

    An order without items has revenue 0, one unit per event row and no
    products, because a missing quantity counts as one.
    """
    r = rollup if rollup is not None else purchase_rollup(events, items)
    k = F.col("k")
    return (r.filter(F.col("event_name") == F.lit("purchase"))
            .select("event_id", "order_date", "user_id", "ga_session_id", "device_category",
                    (F.coalesce(F.col("item_revenue"), F.lit(0)) * k).cast("double")
                    .alias("revenue"),
                    F.when(F.col("item_rows") > 0, F.col("item_units") * k).otherwise(k)
                    .cast("bigint").alias("total_items"),
                    F.coalesce("distinct_items", F.lit(0)).cast("bigint")
                    .alias("distinct_products")))


def acquisition_touchpoints(sessions: DataFrame, prefer_non_direct: bool = True) -> DataFrame:
    """Each browser's acquisition channel, normalised.

    With ``prefer_non_direct`` the earliest non-direct session wins, else the
    earliest session; ties go to the lower session id, NULL last. Picking by
    ``min_by`` aggregates partially, so a browser with very many sessions is
    reduced before the shuffle instead of being sorted in one task.
    """
    src = normalize_channel("session_source")
    med = normalize_channel("session_medium")
    direct = med.isin(*DIRECT_MEDIUMS) if prefer_non_direct else F.lit(False)
    order = F.struct(direct.alias("d"), F.col("session_start_timestamp").alias("t"),
                     F.col("ga_session_id").isNull().alias("n"), F.col("ga_session_id").alias("s"))
    return (sessions.groupBy("user_id")
            .agg(F.min_by(F.struct(src.alias("s"), med.alias("m")), order).alias("c"))
            .select("user_id", F.col("c.s").alias("session_source"),
                    F.col("c.m").alias("session_medium")))


def purchase_touchpoints(conversions: DataFrame, sessions: DataFrame,
                         lookback_days: int = 29) -> DataFrame:
    """Pair each purchase with the same browser's sessions of the prior days.

    A session counts if it started in ``[purchase - lookback_days, purchase)``.
    A purchase without such a session (or without a browser) keeps one row of
    NULL touch columns; repeated purchase rows repeat their output.

    The range join is bucketed by calendar day: each purchase is replicated to
    the ``lookback_days + 1`` days its window spans and equi-joined on
    (browser, day) with the exact range as a residual filter. That bounds a
    join key by one browser-day of sessions, so a browser with a huge history
    does not land in one task, and the inner join lets adaptive execution
    split any remaining hot key on either side. Both sides are shuffled: Spark does
    not count the replicas when it judges whether the purchases fit into every task.
    """
    lb = F.make_dt_interval(F.lit(lookback_days))
    c = conversions.select("purchase_id", "user_id", "purchase_timestamp")
    c_days = (c.filter(F.col("user_id").isNotNull())
              .withColumn("day", F.explode(F.sequence(
                  F.to_date(F.col("purchase_timestamp") - lb),
                  F.to_date("purchase_timestamp")))))
    s = sessions.select("user_id",
                        F.col("session_start_timestamp").alias("touchpoint_timestamp"),
                        F.col("session_source").alias("touchpoint_source"),
                        F.col("session_medium").alias("touchpoint_medium"),
                        F.to_date("session_start_timestamp").alias("day"))
    matched = (c_days.join(s.hint("merge"), ["user_id", "day"], "inner")
               .filter((F.col("touchpoint_timestamp") >= F.col("purchase_timestamp") - lb)
                       & (F.col("touchpoint_timestamp") < F.col("purchase_timestamp")))
               .select("purchase_id", "user_id", "purchase_timestamp", "touchpoint_timestamp",
                       "touchpoint_source", "touchpoint_medium"))
    unmatched = (c.join(matched.select("purchase_id").distinct(), "purchase_id", "left_anti")
                 .select("purchase_id", "user_id", "purchase_timestamp",
                         F.lit(None).cast("timestamp_ntz").alias("touchpoint_timestamp"),
                         F.lit(None).cast("string").alias("touchpoint_source"),
                         F.lit(None).cast("string").alias("touchpoint_medium")))
    return matched.unionByName(unmatched)


# Reference SQL (DuckDB dialect) over the raw ``shop_events`` table.

_FIRST_ORDER = "event_timestamp, event_id, " + ", ".join(
    f"{c} NULLS FIRST" for c in FIRST_EVENT_ATTRIBUTES)

USER_SESSIONS_SQL = with_views(f"""
SELECT user_id, ga_session_id,
       min(event_timestamp) AS session_start_timestamp,
       max(event_timestamp) AS session_end_timestamp,
       first(device_category ORDER BY {_FIRST_ORDER}) AS device_category,
       first(source ORDER BY {_FIRST_ORDER}) AS session_source,
       first(medium ORDER BY {_FIRST_ORDER}) AS session_medium,
       first(campaign_name ORDER BY {_FIRST_ORDER}) AS session_campaign,
       first(page_location ORDER BY {_FIRST_ORDER}) AS landing_page,
       max(country) AS country,
       count(*) AS event_count
FROM fe
GROUP BY user_id, ga_session_id""", fe=FLATTEN_EVENTS_SQL)

# Statements over a purchase, order or session table take the stored job results.
CONVERSION_EVENTS_VIEW = "SELECT * FROM conversion_events"
USER_ORDERS_VIEW = "SELECT * FROM user_orders"


def _acquisition_sql(prefer_non_direct: bool) -> str:
    direct = ("CASE WHEN med IN ('(not set)', '(none)', 'direct') THEN 1 ELSE 0 END, "
              if prefer_non_direct else "")
    return with_views(f"""
SELECT user_id, src AS session_source, med AS session_medium
FROM (
  SELECT user_id, src, med,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY {direct}session_start_timestamp, ga_session_id NULLS LAST) AS rn
  FROM (SELECT user_id, ga_session_id, session_start_timestamp,
               {normalized("session_source")} AS src, {normalized("session_medium")} AS med
        FROM s) n
) r
WHERE rn = 1""", s=USER_SESSIONS_SQL)


ACQUISITION_TOUCHPOINTS_SQL = _acquisition_sql(True)
ACQUISITION_TOUCHPOINTS_EARLIEST_SQL = _acquisition_sql(False)

PURCHASE_TOUCHPOINTS_SQL = with_views("""
SELECT c.purchase_id, c.user_id, c.purchase_timestamp,
       s.session_start_timestamp AS touchpoint_timestamp,
       s.session_source AS touchpoint_source,
       s.session_medium AS touchpoint_medium
FROM c LEFT JOIN s
  ON s.user_id = c.user_id
 AND s.session_start_timestamp >= c.purchase_timestamp - INTERVAL 29 DAY
 AND s.session_start_timestamp < c.purchase_timestamp""",
    c=CONVERSION_EVENTS_VIEW, s=USER_SESSIONS_SQL)
