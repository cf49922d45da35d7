"""Flatten raw events into the star schema: events, event items, users, items.

Each function reads the raw nested export and returns a flat DataFrame. They
only project, explode and aggregate, so nested-column pruning reaches the
Parquet scan and the dimensions aggregate partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import (
    event_id,
    micros_to_timestamp,
    param_from_array,
    param_from_map,
    shard_to_date,
)

# Parameters lifted out of the key/value list: (output column, key, value slot).
EVENT_PARAMS = (
    ("ga_session_id", "ga_session_id", "int_value"),
    ("page_location", "page_location", "string_value"),
    ("page_referrer", "page_referrer", "string_value"),
    ("engagement_time_msec", "engagement_time_msec", "int_value"),
    ("gclid", "gclid", "string_value"),
    ("utm_source", "utm_source", "string_value"),
    ("utm_medium", "utm_medium", "string_value"),
    ("utm_campaign", "utm_campaign", "string_value"),
    ("utm_term", "utm_term", "string_value"),
    ("utm_content", "utm_content", "string_value"),
)

ITEM_FIELDS = (
    "item_id", "item_name", "quantity", "price", "price_in_usd", "item_revenue_in_usd",
    "item_revenue", "coupon", "affiliation", "location_id", "item_list_id", "item_list_name",
    "item_list_index", "promotion_id", "promotion_name", "creative_name", "creative_slot",
)

ITEM_ATTRIBUTES = (
    "item_name", "item_brand", "item_variant", "item_category", "item_category2",
    "item_category3", "item_category4", "item_category5",
)

# Order in which build_items picks one element's attributes per item id.
ITEM_PICK_ORDER = (
    "item_category", "item_name", "item_brand", "item_variant", "item_category2",
    "item_category3", "item_category4", "item_category5",
)


def _param_columns(getter) -> list[Column]:
    return [getter(name, key, slot).alias(name) for name, key, slot in EVENT_PARAMS]


def flatten_events(raw: DataFrame) -> DataFrame:
    """One flat row per raw event; repeats stay, so ``event_id`` may repeat.

    Columns: derived event id, parsed shard date, zone-less UTC event time,
    the pseudonymous browser id as ``user_id``, ten typed parameters, commerce,
    channel, geography and device fields, all copied unchanged.
    """
    p = {name: param_from_array(F.col("event_params"), key, slot).alias(name)
         for name, key, slot in EVENT_PARAMS}
    return raw.select(
        event_id().alias("event_id"),
        shard_to_date("event_date").alias("event_date"),
        micros_to_timestamp("event_timestamp").alias("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id").alias("user_id"),
        p["ga_session_id"], p["page_location"], p["page_referrer"], p["engagement_time_msec"],
        p["gclid"], p["utm_source"], p["utm_medium"], p["utm_campaign"], p["utm_term"],
        p["utm_content"],
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("event_value_in_usd"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign_name"),
        F.col("geo.continent").alias("continent"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("device.web_info.browser").alias("browser"),
        F.col("device.mobile_brand_name").alias("mobile_brand_name"),
    )


def params_from_map(df: DataFrame, map_col: str = "event_params_map") -> DataFrame:
    """Typed parameters read through a key-to-value-struct map.

    For exports (or upstream jobs) that carry the parameters as a map instead
    of a key/value list; the values equal those :func:`flatten_events` reads
    from the list when each key's first entry became the map value.
    """
    return df.select(
        event_id().alias("event_id"),
        *_param_columns(lambda n, k, s: param_from_map(F.col(map_col), k, s)),
    )


def _items_exploded(raw: DataFrame, fields: tuple[str, ...], with_event_name: bool) -> DataFrame:
    extra = ["event_name"] if with_event_name else []
    return (raw.select(event_id().alias("event_id"),
                       F.col("user_pseudo_id").alias("user_uid"),
                       micros_to_timestamp("event_timestamp").alias("event_timestamp"),
                       shard_to_date("event_date").alias("event_date"),
                       *extra,
                       F.explode("items").alias("item"))
            .select("event_id", "user_uid", "event_timestamp", "event_date", *extra,
                    *[F.col("item")[f].alias(f) for f in fields]))


def explode_event_items(raw: DataFrame, with_event_name: bool = False) -> DataFrame:
    """One row per line item of each event, repeats included.

    NULL or empty item lists give no row; a NULL element gives a row of NULL
    item fields. Refund amounts, brand, variant and categories stay in the
    item dimension. ``with_event_name`` also carries the event's name, which
    spares item marts a join back to the events (the name is part of the
    event id, so every row of one id has the same name).
    """
    return _items_exploded(raw, ITEM_FIELDS, with_event_name)


def event_lines(raw: DataFrame) -> DataFrame:
    """Events and their items in one table, read in one pass.

    An event without items has one row, others one per item. ``is_event`` marks one row of
    each event, ``is_item`` the rows that hold an item. Events without items are left out
    unless they add to a cart or buy.
    """
    fields = ("item_id", "price", "quantity")
    named = raw.filter((F.size("items.item_id") > 0)
                       | F.col("event_name").isin("add_to_cart", "purchase"))
    session = dict((name, (key, slot)) for name, key, slot in EVENT_PARAMS)["ga_session_id"]
    return (named.select(event_id().alias("event_id"), "event_name",
                         F.col("user_pseudo_id").alias("user_id"),
                         param_from_array("event_params", *session).alias("ga_session_id"),
                         micros_to_timestamp("event_timestamp").alias("event_timestamp"),
                         F.posexplode_outer(F.arrays_zip(*[f"items.{f}" for f in fields]))
                         .alias("position", "item"))
            .select("event_id", "event_name", "user_id", "ga_session_id", "event_timestamp",
                    (F.coalesce("position", F.lit(0)) == 0).alias("is_event"),
                    F.col("position").isNotNull().alias("is_item"),
                    *[F.col("item")[f].alias(f) for f in fields]))


def build_users(raw: DataFrame) -> DataFrame:
    """User dimension: one row per browser id with its earliest first touch.

    Browser-less rows (cookieless pings) form one row with a NULL id.
    """
    return (raw.groupBy(F.col("user_pseudo_id").alias("user_id"))
            .agg(F.min("user_first_touch_timestamp").alias("ft"))
            .select("user_id", micros_to_timestamp("ft").alias("user_first_touch_timestamp")))


def _nulls_last_key(cols: tuple[str, ...], prefix: str = "") -> Column:
    parts = []
    for c in cols:
        parts += [F.col(prefix + c).isNull().alias(f"{c}_null"), F.col(prefix + c).alias(c)]
    return F.struct(*parts)


def build_items(raw: DataFrame) -> DataFrame:
    """Item dimension: one row per item id with one element's attributes.

    One id may carry several names or categories across events; the chosen
    element is the first by category, name, brand, variant and the lower
    category levels, ascending with NULLs last, so reruns pick the same one.
    """
    elems = raw.select(F.explode("items").alias("item")).select(
        F.col("item.item_id").alias("item_id"),
        *[F.col("item")[a].alias(a) for a in ITEM_ATTRIBUTES])
    picked = elems.groupBy("item_id").agg(
        F.min_by(F.struct(*ITEM_ATTRIBUTES), _nulls_last_key(ITEM_PICK_ORDER)).alias("a"))
    return picked.select("item_id", *[F.col("a")[c].alias(c) for c in ITEM_ATTRIBUTES])


def item_revenue_coverage(items: DataFrame) -> DataFrame:
    """How many line items carry a price, and a computable price times quantity."""
    return items.agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count("price").alias("rows_with_price"),
        F.count_if(F.col("price").isNotNull() & F.col("quantity").isNotNull())
        .alias("rows_with_line_value"),
    )


def profile_events(raw: DataFrame) -> DataFrame:
    """Profile raw events per batch month (first day of the shard's month).

    Rows, epoch-microsecond time span, earliest shard as a date, and the
    distinct event names sorted by code point. Names are deduplicated per
    month before they are gathered, so only distinct names meet in one row.
    """
    with_month = raw.select(
        F.trunc(shard_to_date("event_date"), "month").alias("batch_month"),
        shard_to_date("event_date").alias("d"), "event_timestamp", "event_name")
    stats = with_month.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_timestamp").alias("min_event_timestamp"),
        F.max("event_timestamp").alias("max_event_timestamp"),
        F.min("d").alias("earliest_event_date"))
    names = (with_month.filter(F.col("event_name").isNotNull())
             .select("batch_month", "event_name").distinct()
             .groupBy("batch_month")
             .agg(F.sort_array(F.collect_list("event_name")).alias("event_names")))
    return (stats.join(names, "batch_month", "left")
            .select("batch_month", "rows", "min_event_timestamp", "max_event_timestamp",
                    "earliest_event_date",
                    F.coalesce("event_names", F.array().cast("array<string>"))
                    .alias("event_names")))


# Reference SQL (DuckDB dialect) over the raw ``shop_events`` table.

def _param_sql(key: str, slot: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"


EVENT_ID_SQL = "md5(concat_ws('_', user_pseudo_id, CAST(event_timestamp AS VARCHAR), event_name))"

FLATTEN_EVENTS_SQL = f"""
SELECT {EVENT_ID_SQL} AS event_id,
       CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
       make_timestamp(event_timestamp) AS event_timestamp,
       event_name,
       user_pseudo_id AS user_id,
       {", ".join(f"{_param_sql(k, s)} AS {n}" for n, k, s in EVENT_PARAMS)},
       ecommerce.transaction_id AS transaction_id,
       event_value_in_usd,
       traffic_source.source AS source,
       traffic_source.medium AS medium,
       traffic_source.name AS campaign_name,
       geo.continent AS continent, geo.country AS country, geo.region AS region, geo.city AS city,
       device.category AS device_category,
       device.operating_system AS operating_system,
       device.web_info.browser AS browser,
       device.mobile_brand_name AS mobile_brand_name
FROM shop_events"""

EXPLODE_EVENT_ITEMS_SQL = f"""
SELECT event_id, user_uid, event_timestamp, event_date,
       {", ".join(f"it.{c} AS {c}" for c in ITEM_FIELDS)}
FROM (
  SELECT {EVENT_ID_SQL} AS event_id, user_pseudo_id AS user_uid,
         make_timestamp(event_timestamp) AS event_timestamp,
         CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
         unnest(items) AS it
  FROM shop_events
) x"""

BUILD_USERS_SQL = """
SELECT user_pseudo_id AS user_id,
       make_timestamp(min(user_first_touch_timestamp)) AS user_first_touch_timestamp
FROM shop_events
GROUP BY user_pseudo_id"""

BUILD_ITEMS_SQL = f"""
SELECT item_id, {", ".join(ITEM_ATTRIBUTES)}
FROM (
  SELECT it.item_id AS item_id, {", ".join(f"it.{a} AS {a}" for a in ITEM_ATTRIBUTES)},
         row_number() OVER (PARTITION BY it.item_id
                            ORDER BY {", ".join(f"it.{a} NULLS LAST" for a in ITEM_PICK_ORDER)}) AS rn
  FROM (SELECT unnest(items) AS it FROM shop_events) e
) r
WHERE rn = 1"""

ITEM_REVENUE_COVERAGE_SQL = f"""
SELECT count(*) AS item_rows, count(price) AS rows_with_price,
       count(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS rows_with_line_value
FROM ({EXPLODE_EVENT_ITEMS_SQL}) i"""

PROFILE_EVENT_BATCHES_SQL = """
SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS batch_month,
       count(*) AS rows,
       min(event_timestamp) AS min_event_timestamp,
       max(event_timestamp) AS max_event_timestamp,
       CAST(min(strptime(event_date, '%Y%m%d')) AS DATE) AS earliest_event_date,
       coalesce(list_sort(list(DISTINCT event_name) FILTER (WHERE event_name IS NOT NULL)), []) AS event_names
FROM shop_events
GROUP BY 1"""
