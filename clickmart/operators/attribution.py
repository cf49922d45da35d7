"""Marketing attribution over purchase touchpoints.

Touchpoints pair each purchase with the browser's sessions of the prior 29
days (:func:`clickmart.operators.entities.purchase_touchpoints`). A touch is
valid for credit unless its channel is a direct or placeholder value. The
single-touch models pick a winner per purchase with ``min_by``, a partial
aggregate, so a purchase with a very long touch history never needs a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions import (
    INVALID_TOUCH_MEDIUMS,
    INVALID_TOUCH_SOURCES,
    is_valid_touch,
    money,
    normalize_channel,
    round_money,
    timestamp_to_micros,
)
from clickmart.functions.sqltext import money as money_sql
from clickmart.functions.sqltext import normalized, rounded, with_views
from clickmart.operators.entities import CONVERSION_EVENTS_VIEW, PURCHASE_TOUCHPOINTS_SQL

ATTRIBUTION_COLUMNS = ("purchase_id", "user_id", "purchase_revenue", "purchase_timestamp",
                       "touchpoint_timestamp", "touchpoint_source", "touchpoint_medium")


def valid_touches(touchpoints: DataFrame) -> DataFrame:
    """Touchpoints whose source and medium may receive credit."""
    return touchpoints.filter(is_valid_touch() & F.col("touchpoint_timestamp").isNotNull())


def _single_touch(touchpoints: DataFrame, conversions: DataFrame, latest: bool) -> DataFrame:
    t = F.col("touchpoint_timestamp")
    first_key = -timestamp_to_micros(t) if latest else t
    order = F.struct(first_key.alias("t"), F.col("touchpoint_source").alias("s"),
                     F.col("touchpoint_medium").alias("m"))
    winners = (valid_touches(touchpoints).groupBy("purchase_id")
               .agg(F.min_by(F.struct("user_id", "purchase_timestamp", "touchpoint_timestamp",
                                      "touchpoint_source", "touchpoint_medium"), order)
                    .alias("w"))
               .select("purchase_id", "w.*"))
    revenue = conversions.select(
        "purchase_id", F.col("purchase_revenue").cast("float").alias("purchase_revenue"))
    return revenue.join(winners, "purchase_id", "inner").select(*ATTRIBUTION_COLUMNS)


def first_touch_attribution(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Credit each purchase's whole revenue to its earliest valid touch.

    Ties go to the smaller source, then medium. Purchases without a valid
    touch give no row; repeated purchase rows repeat.
    """
    return _single_touch(touchpoints, conversions, latest=False)


def last_touch_attribution(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Credit each purchase's whole revenue to its latest valid touch."""
    return _single_touch(touchpoints, conversions, latest=True)


def nearest_touch_attribution(purchases: DataFrame, sessions: DataFrame, latest: bool,
                              lookback_days: int = 29) -> DataFrame:
    """First-touch or (``latest``) last-touch credit, without pairing purchases and sessions.

    ``purchases`` has a row per purchase id (:func:`entities.purchases_once`). Only one touch
    can win: the last one before the purchase, or the first one since the lookback began. Both
    are the nearest touch on one side of a mark on the browser's timeline. It is carried
    along the days: within a day by a running minimum, and from the nearest day with a touch
    otherwise. So each table is read once, and a task sorts one browser's day at most.
    """
    way = 1 if latest else -1  # first touches are searched backwards in time
    place = lambda at: timestamp_to_micros(at) * way
    bought, started = F.col("purchase_timestamp"), F.col("session_start_timestamp")
    begin = bought - F.make_dt_interval(F.lit(lookback_days))
    day = F.floor(F.col("place") / 86_400_000_000).alias("day")
    touches = (sessions.filter(F.col("user_id").isNotNull())
               .select("user_id", place(started).alias("place"),
                       F.col("session_source").alias("touchpoint_source"),
                       F.col("session_medium").alias("touchpoint_medium"))
               .filter(is_valid_touch())
               .select("user_id", "place", day, F.struct(
                   (-F.col("place")).alias("back"), "touchpoint_source", "touchpoint_medium")
                   .alias("touch")))
    marks = (purchases.filter(F.col("user_id").isNotNull())
             .withColumn("place", place(bought if latest else begin))
             .select("user_id", "place", day, F.struct(
                 "purchase_id", "purchase_timestamp", "purchase_revenue", "repeats").alias("purchase")))
    # A touch at the purchase's own time comes too late; one at the lookback's start counts.
    tie = F.col("touch").isNotNull() if latest else F.col("touch").isNull()
    same_day = (Window.partitionBy("user_id", "day").orderBy("place", tie)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (marks.unionByName(touches, allowMissingColumns=True)
             .withColumn("touch", F.min("touch").over(same_day)).filter("purchase IS NOT NULL"))
    days = (touches.groupBy("user_id", "day").agg(F.min("touch").alias("latest"))
            .withColumn("until", F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))))
    # Each day with touches answers for the days after it, up to and with the next one.
    reach = F.least(F.coalesce("until", F.col("day") + lookback_days + 1),
                    F.col("day") + lookback_days + 1)
    carried = days.select("user_id", "latest",
                          F.explode(F.sequence(F.col("day") + 1, reach)).alias("day"))
    at = F.timestamp_add("MICROSECOND", -F.col("touch.back") * way,
                         F.lit("1970-01-01").cast("timestamp_ntz"))
    return (found.join(carried, ["user_id", "day"], "left")
            .select("user_id", "purchase.*", F.coalesce("touch", "latest").alias("touch"))
            .select("*", at.alias("touchpoint_timestamp"), "touch.touchpoint_source",
                    "touch.touchpoint_medium")
            .filter((F.col("touchpoint_timestamp") >= begin) & (F.col("touchpoint_timestamp") < bought))
            .withColumn("purchase_revenue", F.col("purchase_revenue").cast("float"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("repeats"))))
            .select(*ATTRIBUTION_COLUMNS))


def _distinct_valid(touchpoints: DataFrame) -> DataFrame:
    return valid_touches(touchpoints).distinct()


def multi_touch_paths(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Purchases and revenue per ordered path of valid touches.

    A path lists ``source / medium`` of each distinct valid touch in time
    order (then source, medium), joined by `` > ``. Only a purchase's own
    touches meet in one row; paths are then aggregated partially.
    """
    step = F.struct(F.col("touchpoint_timestamp").alias("t"),
                    F.col("touchpoint_source").alias("s"), F.col("touchpoint_medium").alias("m"))
    paths = (_distinct_valid(touchpoints).groupBy("purchase_id")
             .agg(F.array_sort(F.collect_list(step)).alias("steps"))
             .select("purchase_id",
                     F.array_join(F.transform("steps", lambda x: F.concat_ws(" / ", x["s"], x["m"])),
                                  " > ").alias("path"),
                     F.size("steps").cast("int").alias("touches")))
    return (conversions.select("purchase_id", "purchase_revenue")
            .join(paths, "purchase_id", "inner")
            .groupBy("path", "touches")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(money("purchase_revenue")).alias("revenue"))
            .select("path", "touches", "purchases", round_money("revenue").alias("revenue")))


def linear_touch_attribution(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Split each purchase's revenue equally over its distinct valid touches.

    Shares are counted per (purchase, normalised channel) first, so the join
    back to purchase rows carries one row per channel, not per touch.
    """
    dv = _distinct_valid(touchpoints).select(
        "purchase_id", normalize_channel("touchpoint_source").alias("source"),
        normalize_channel("touchpoint_medium").alias("medium"))
    per_channel = dv.groupBy("purchase_id", "source", "medium").agg(F.count(F.lit(1)).alias("m"))
    per_purchase = dv.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("n"))
    shares = per_channel.join(per_purchase, "purchase_id").select(
        "purchase_id", "source", "medium", (F.col("m") / F.col("n")).alias("share"))
    return (conversions.select("purchase_id", "purchase_revenue")
            .join(shares, "purchase_id", "inner")
            .groupBy("source", "medium")
            .agg(F.sum("share").alias("credited_purchases"),
                 F.sum(F.col("purchase_revenue") * F.col("share")).alias("credited_revenue")))


def _by_channel(attributed: DataFrame, prefix: str) -> DataFrame:
    return (attributed.select(normalize_channel("touchpoint_source").alias("source"),
                              normalize_channel("touchpoint_medium").alias("medium"),
                              F.col("purchase_revenue").cast("double").alias("r"))
            .groupBy("source", "medium")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_purchases"),
                 F.sum("r").alias(f"{prefix}_revenue")))


def attribution_comparison(first: DataFrame, last: DataFrame) -> DataFrame:
    """First-touch against last-touch credit per normalised channel."""
    f = _by_channel(first, "first_touch")
    lt = _by_channel(last, "last_touch")
    j = f.join(lt, ["source", "medium"], "full")
    fr = F.coalesce(F.col("first_touch_revenue"), F.lit(0.0))
    lr = F.coalesce(F.col("last_touch_revenue"), F.lit(0.0))
    return j.select(
        "source", "medium",
        F.coalesce("first_touch_purchases", F.lit(0)).cast("bigint").alias("first_touch_purchases"),
        round_money(fr).alias("first_touch_revenue"),
        F.coalesce("last_touch_purchases", F.lit(0)).cast("bigint").alias("last_touch_purchases"),
        round_money(lr).alias("last_touch_revenue"),
        (round_money(lr) - round_money(fr)).cast("decimal(18,3)").alias("revenue_shift"))


def session_path_lengths(conversions: DataFrame, sessions: DataFrame,
                         lookback_days: int = 29) -> DataFrame:
    """How many sessions precede a purchase, by channel, and how far back they lie.

    A purchase's path is every earlier session of its browser, so the result shows
    what a lookback window of ``lookback_days`` leaves out. Earlier sessions are
    counted by a running total along each browser's and channel's timeline, not by
    pairing every purchase with every session.
    """
    bought = conversions.groupBy("purchase_id").agg(
        F.min("user_id").alias("user_id"), F.min("purchase_timestamp").alias("bought"))
    channel = ["user_id", "source", "medium"]
    started = sessions.filter(F.col("user_id").isNotNull()).select(
        "user_id", normalize_channel("session_source").alias("source"),
        normalize_channel("session_medium").alias("medium"),
        F.col("session_start_timestamp").alias("at"))
    earliest = started.groupBy(*channel).agg(F.min("at").alias("first"))
    pairs = (bought.alias("p").join(earliest.alias("c"), (F.col("p.user_id") == F.col("c.user_id"))
                                    & (F.col("c.first") < F.col("p.bought")), "left")
             .select("purchase_id", "p.user_id", "source", "medium", "bought", "first"))
    days = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("bought")) / 86_400_000_000
    mark = lambda at, name: F.struct(at.alias("at"), F.lit(name).alias("mark"))
    marks = pairs.filter(F.col("source").isNotNull()).select(
        *channel, "purchase_id", days.alias("days"), F.explode(F.array(
            mark(F.col("bought"), "bought"),
            mark(F.timestamp_add("DAY", F.lit(-lookback_days), F.col("bought")), "lookback")))
        .alias("m")).select(*channel, "purchase_id", "days", "m.*", F.lit(0).alias("session"))
    # A mark sorts before sessions of the same time, which didn't start before it.
    before = F.sum("session").over(Window.partitionBy(*channel).orderBy("at", "session")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (marks.unionByName(started.withColumn("session", F.lit(1)), allowMissingColumns=True)
               .withColumn("before", before).filter("session = 0")
               .groupBy("purchase_id", "source", "medium", "days")
               .agg(F.max(F.when(F.col("mark") == "bought", F.col("before"))).alias("sessions"),
                    F.max(F.when(F.col("mark") == "lookback", F.col("before"))).alias("older")))
    paths = counted.withColumn("path_length", F.sum("sessions").over(
        Window.partitionBy("purchase_id"))).select(
        "path_length", "source", "medium", "sessions",
        (F.col("sessions") - F.col("older")).alias("recent"), "days")
    none = pairs.filter(F.col("source").isNull()).select(
        F.lit(0).cast("bigint").alias("path_length"), "source", "medium",
        F.lit(0).cast("bigint").alias("sessions"), F.lit(0).cast("bigint").alias("recent"),
        F.lit(None).cast("double").alias("days"))
    return paths.unionByName(none).groupBy("path_length", "source", "medium").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("sessions").alias("sessions"),
        F.sum("recent").alias("sessions_in_lookback"), F.median("days").alias("median_days_back"))


# Reference SQL (DuckDB dialect) over the raw ``shop_events`` table.

def _quoted(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


VALID_TOUCHES_SQL = with_views(f"""
SELECT * FROM pt
WHERE touchpoint_source IS NOT NULL AND touchpoint_medium IS NOT NULL
  AND touchpoint_source NOT IN ({_quoted(INVALID_TOUCH_SOURCES)})
  AND touchpoint_medium NOT IN ({_quoted(INVALID_TOUCH_MEDIUMS)})""", pt=PURCHASE_TOUCHPOINTS_SQL)


def _single_touch_sql(latest: bool) -> str:
    order = "touchpoint_timestamp DESC" if latest else "touchpoint_timestamp"
    return with_views(f"""
SELECT w.purchase_id, w.user_id, CAST(c.purchase_revenue AS FLOAT) AS purchase_revenue,
       w.purchase_timestamp, w.touchpoint_timestamp, w.touchpoint_source, w.touchpoint_medium
FROM c JOIN (
  SELECT *, row_number() OVER (PARTITION BY purchase_id
                               ORDER BY {order}, touchpoint_source, touchpoint_medium) AS rn
  FROM v
) w ON w.purchase_id = c.purchase_id AND w.rn = 1""", c=CONVERSION_EVENTS_VIEW, v=VALID_TOUCHES_SQL)


FIRST_TOUCH_ATTRIBUTION_SQL = _single_touch_sql(False)
LAST_TOUCH_ATTRIBUTION_SQL = _single_touch_sql(True)

MULTI_TOUCH_PATHS_SQL = with_views(f"""
SELECT p.path, p.touches, count(*) AS purchases, {rounded(f"sum({money_sql('c.purchase_revenue')})")} AS revenue
FROM c JOIN (
  SELECT purchase_id,
         string_agg(touchpoint_source || ' / ' || touchpoint_medium, ' > '
                    ORDER BY touchpoint_timestamp, touchpoint_source, touchpoint_medium) AS path,
         CAST(count(*) AS INTEGER) AS touches
  FROM (SELECT DISTINCT * FROM v) d
  GROUP BY purchase_id
) p ON p.purchase_id = c.purchase_id
GROUP BY p.path, p.touches""", c=CONVERSION_EVENTS_VIEW, v=VALID_TOUCHES_SQL)

LINEAR_TOUCH_ATTRIBUTION_SQL = with_views(f"""
SELECT t.source, t.medium,
       sum(1.0 / t.n) AS credited_purchases,
       sum(c.purchase_revenue / t.n) AS credited_revenue
FROM c JOIN (
  SELECT purchase_id, {normalized("touchpoint_source")} AS source,
         {normalized("touchpoint_medium")} AS medium,
         count(*) OVER (PARTITION BY purchase_id) AS n
  FROM (SELECT DISTINCT * FROM v) d
) t ON t.purchase_id = c.purchase_id
GROUP BY t.source, t.medium""", c=CONVERSION_EVENTS_VIEW, v=VALID_TOUCHES_SQL)


def _channel_totals_sql(prefix: str) -> str:
    return f"""
SELECT {normalized("touchpoint_source")} AS source, {normalized("touchpoint_medium")} AS medium,
       count(*) AS {prefix}_purchases,
       sum(CAST(purchase_revenue AS DOUBLE)) AS {prefix}_revenue
FROM {prefix}
GROUP BY 1, 2"""


ATTRIBUTION_COMPARISON_SQL = with_views(f"""
SELECT coalesce(f.source, l.source) AS source, coalesce(f.medium, l.medium) AS medium,
       CAST(coalesce(f.first_touch_purchases, 0) AS BIGINT) AS first_touch_purchases,
       {rounded("coalesce(f.first_touch_revenue, 0)")} AS first_touch_revenue,
       CAST(coalesce(l.last_touch_purchases, 0) AS BIGINT) AS last_touch_purchases,
       {rounded("coalesce(l.last_touch_revenue, 0)")} AS last_touch_revenue,
       CAST({rounded("coalesce(l.last_touch_revenue, 0)")} - {rounded("coalesce(f.first_touch_revenue, 0)")}
            AS DECIMAL(18,3)) AS revenue_shift
FROM ft f FULL OUTER JOIN lt l ON f.source = l.source AND f.medium = l.medium""",
    first_touch=FIRST_TOUCH_ATTRIBUTION_SQL, last_touch=LAST_TOUCH_ATTRIBUTION_SQL,
    ft=_channel_totals_sql("first_touch"), lt=_channel_totals_sql("last_touch"))
