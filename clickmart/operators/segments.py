"""Customer segments: device cohorts, device spend quartiles, RFM, retention.

Per-user picks use ``min_by`` (partial aggregation); quantile buckets use
:func:`clickmart.functions.ranking.exact_ntile`, which spreads a whole-table
sort over every task instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import (
    calendar_months_between,
    latest_value,
    money,
    round_money,
)
from clickmart.functions.ranking import exact_ntile
from clickmart.functions.sqltext import money as money_sql
from clickmart.functions.sqltext import rounded, with_views
from clickmart.operators.entities import USER_ORDERS_VIEW, USER_SESSIONS_SQL
from clickmart.sources.scratch import Scratch

# RFM segment rules, first match wins: (label, R scores, F scores, M scores);
# None means any score.
RFM_SEGMENTS = (
    ("champions", (4, 5), (4, 5), (4, 5)),
    ("whales", (3, 4, 5), None, (5,)),
    ("loyalists", (4, 5), (4, 5), None),
    ("big-ticket newbies", (4, 5), (1,), (4, 5)),
    ("promising", (4, 5), (2, 3), None),
    ("discount-churners", None, (5,), (1, 2)),
    ("needs attention", (3,), (1, 2), None),
    ("at-risk big spenders", (1, 2), None, (4, 5)),
    ("hibernating", (1, 2), (1, 2), (1, 2)),
    ("new", (5,), (1,), (1, 2, 3)),
)
RFM_FALLBACK = "other"


def acquisition_device_cohorts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, orders and purchasers by acquisition device, month and age.

    A browser's cohort is the device and month of its earliest session with
    a device (ties by session id). Orders from the first day of that month
    on are paired with it; a browser without such orders adds one unpaired
    entry (NULL months, zero revenue and orders).
    """
    order = F.struct(F.col("session_start_timestamp").alias("t"),
                     F.col("ga_session_id").isNull().alias("n"), F.col("ga_session_id").alias("s"))
    cohorts = (sessions.filter(F.col("device_category").isNotNull())
               .groupBy("user_id")
               .agg(F.min_by(F.struct("device_category", "session_start_timestamp"), order)
                    .alias("c"))
               .select("user_id", F.col("c.device_category").alias("acquisition_device"),
                       F.trunc(F.to_date("c.session_start_timestamp"), "month")
                       .alias("acquisition_month")))
    o = orders.select(F.col("user_id").alias("o_user"), "order_date", "revenue", "event_id")
    # Paired entries come from an inner join, which adaptive execution can
    # split on either side when one browser holds very many orders. A cohort
    # is unpaired exactly when its browser's latest order (one row per
    # browser, aggregated partially) is missing or before the cohort month.
    month_start = F.col("acquisition_month").cast("timestamp_ntz")
    matched = cohorts.join(
        o, (F.col("user_id") == F.col("o_user")) & (F.col("order_date") >= month_start), "inner")
    latest = (orders.filter(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max("order_date").alias("latest_order")))
    unpaired = (cohorts.join(latest, "user_id", "left")
                .filter(F.col("latest_order").isNull() | (F.col("latest_order") < month_start))
                .select("user_id", "acquisition_device", "acquisition_month",
                        F.lit(None).cast("string").alias("o_user"),
                        F.lit(None).cast("timestamp_ntz").alias("order_date"),
                        F.lit(None).cast("double").alias("revenue"),
                        F.lit(None).cast("string").alias("event_id")))
    paired = matched.select(*unpaired.columns).unionByName(unpaired)
    return (paired.groupBy("acquisition_device", "acquisition_month",
                           calendar_months_between("acquisition_month", "order_date")
                           .alias("months_since_acquisition"))
            .agg(F.sum(F.coalesce(money("revenue"), F.lit(0))).alias("r"),
                 F.count("event_id").alias("orders"),
                 F.count_distinct(F.when(F.col("o_user").isNotNull(), F.col("user_id")))
                 .alias("purchasers"))
            .select("acquisition_device", "acquisition_month", "months_since_acquisition",
                    round_money("r").alias("total_revenue"),
                    F.col("orders").cast("int").alias("orders"),
                    F.col("purchasers").cast("int").alias("purchasers")))


def user_device_segments(orders: DataFrame) -> DataFrame:
    """Each buyer's dominant ordering device and spend quartile on it.

    The dominant device has the most orders, then revenue, then sessions,
    then the smallest name. Quartile 1 holds the top spenders among buyers of
    the same dominant device (by revenue, orders, sessions, then browser id).
    """
    per_device = orders.groupBy("user_id", "device_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(money("revenue")).alias("revenue"),
        F.count_distinct("ga_session_id").alias("sessions"))
    pick = F.struct((-F.col("orders")).alias("o"), (-F.col("revenue")).alias("r"),
                    (-F.col("sessions")).alias("s"),
                    F.col("device_category").isNull().alias("dn"),
                    F.col("device_category").alias("d"))
    dominant = (per_device.groupBy("user_id")
                .agg(F.min_by(F.struct("device_category", "orders", "revenue", "sessions"), pick)
                     .alias("w"))
                .select("user_id", F.col("w.device_category").alias("dominant_device"),
                        F.col("w.orders").alias("orders"), F.col("w.revenue").alias("revenue"),
                        F.col("w.sessions").alias("sessions")))
    ranked = exact_ntile(
        dominant, 4,
        [F.col("revenue").desc(), F.col("orders").desc(), F.col("sessions").desc(),
         F.col("user_id").asc_nulls_last()],
        "spend_quartile", groups=["dominant_device"])
    q = F.col("spend_quartile")
    suffix = F.when(q == 1, F.lit(" (Top Spenders)")).when(q == 4, F.lit(" (Low Spenders)")) \
        .otherwise(F.lit(""))
    return ranked.select(
        "user_id", "dominant_device",
        round_money("revenue").alias("total_revenue"),
        q.alias("spend_quartile"),
        F.col("sessions").cast("int").alias("total_sessions"),
        F.concat(F.col("dominant_device"), F.lit(" - Q"), q.cast("string"), suffix)
        .alias("segment_name"))


def rfm(orders: DataFrame, window_days: int = 365) -> DataFrame:
    """Recency, frequency and monetary value per buyer.

    Anchored on the latest order date A: recency counts calendar days from
    the buyer's latest order ever; frequency and monetary cover orders in
    (A - window_days, A]. Lapsed buyers keep a row with zeros. Orders are reduced to
    buyers and days once and stored; the anchor and the sums both come from that.
    """
    daily = Scratch(orders.sparkSession, "rfm").store(
        orders.groupBy("user_id", F.to_date("order_date").alias("d"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(money("revenue")).alias("revenue")))
    d = F.col("d")
    a = latest_value(daily, "d")
    if a is None:
        a_lit = F.lit(None).cast("date")
    else:
        a_lit = F.lit(a)
    in_window = (d > F.date_sub(a_lit, window_days)) & (d <= a_lit)
    return (daily.groupBy("user_id")
            .agg(F.max(d).alias("max_purchase_date"),
                 F.coalesce(F.sum(F.when(in_window, F.col("orders"))), F.lit(0)).alias("frequency"),
                 F.sum(F.when(in_window, F.col("revenue"))).alias("m"))
            .select("user_id",
                    F.datediff(a_lit, "max_purchase_date").cast("int").alias("recency"),
                    F.col("frequency").cast("int").alias("frequency"),
                    round_money(F.coalesce("m", F.lit(0))).alias("monetary"),
                    a_lit.alias("as_of_date"), "max_purchase_date"))


def _segment_label():
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    expr = None
    for label, rs, fs, ms in RFM_SEGMENTS:
        cond = F.lit(True)
        for c, vals in ((r, rs), (f, fs), (m, ms)):
            if vals is not None:
                cond = cond & c.isin(*vals)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(RFM_FALLBACK))


def rfm_scoring(rfm_df: DataFrame, best_is_five: bool = False) -> DataFrame:
    """Quintile scores and one of eleven segment labels per buyer.

    By default scores order recency ascending and frequency and monetary
    descending (ties by browser id), so the best buyers get 1 and the
    ``champions`` label goes to the weakest. ``best_is_five`` reverses every
    sort so that 5 is best and the labels mean what they say.
    """
    u = F.col("user_id")
    if best_is_five:
        orders = {"r_score": [F.col("recency").desc_nulls_last(), u.desc_nulls_last()],
                  "f_score": [F.col("frequency").asc_nulls_last(), u.desc_nulls_last()],
                  "m_score": [F.col("monetary").asc_nulls_last(), u.desc_nulls_last()]}
    else:
        orders = {"r_score": [F.col("recency").asc_nulls_last(), u.asc_nulls_last()],
                  "f_score": [F.col("frequency").desc_nulls_last(), u.asc_nulls_last()],
                  "m_score": [F.col("monetary").desc_nulls_last(), u.asc_nulls_last()]}
    scored = rfm_df
    for name, order in orders.items():
        scored = exact_ntile(scored, 5, order, name)
    return scored.select("as_of_date", "user_id", "recency", "frequency", "monetary",
                         "r_score", "f_score", "m_score", _segment_label().alias("rfm_segment"))


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Active browsers by first-visit month and calendar months since."""
    s = sessions.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.trunc(F.to_date("session_start_timestamp"), "month").alias("m"))
    active = s.distinct()
    cohort = active.groupBy("user_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return (active.join(cohort, "user_id")
            .groupBy("cohort_month", calendar_months_between("cohort_month", "m")
                     .alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_users", "cohort_users"))




# Reference SQL (DuckDB dialect) over the raw ``shop_events`` table.

ACQUISITION_DEVICE_COHORTS_SQL = with_views(f"""
SELECT c.acquisition_device, c.acquisition_month,
       CAST((year(o.order_date) * 12 + month(o.order_date))
            - (year(c.acquisition_month) * 12 + month(c.acquisition_month)) AS INTEGER)
         AS months_since_acquisition,
       {rounded(f"sum(coalesce({money_sql('o.revenue')}, 0))")} AS total_revenue,
       CAST(count(o.event_id) AS INTEGER) AS orders,
       CAST(count(DISTINCT CASE WHEN o.event_id IS NOT NULL THEN c.user_id END) AS INTEGER) AS purchasers
FROM (
  SELECT user_id, device_category AS acquisition_device,
         CAST(date_trunc('month', session_start_timestamp) AS DATE) AS acquisition_month
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY session_start_timestamp, ga_session_id NULLS LAST) AS rn
    FROM s WHERE device_category IS NOT NULL
  ) r WHERE rn = 1
) c
LEFT JOIN o ON o.user_id = c.user_id AND o.order_date >= CAST(c.acquisition_month AS TIMESTAMP)
GROUP BY 1, 2, 3""", s=USER_SESSIONS_SQL, o=USER_ORDERS_VIEW)

USER_DEVICE_SEGMENTS_VIEW = "SELECT * FROM user_device_segments"

RFM_SQL = with_views(f"""
SELECT user_id,
       CAST(a - max(CAST(order_date AS DATE)) AS INTEGER) AS recency,
       CAST(count(*) FILTER (WHERE CAST(order_date AS DATE) > a - INTERVAL 365 DAY
                               AND CAST(order_date AS DATE) <= a) AS INTEGER) AS frequency,
       {rounded(f"coalesce(sum(coalesce({money_sql('revenue')}, 0)) FILTER (WHERE CAST(order_date AS DATE) > a - INTERVAL 365 DAY AND CAST(order_date AS DATE) <= a), 0)")} AS monetary,
       a AS as_of_date,
       max(CAST(order_date AS DATE)) AS max_purchase_date
FROM (SELECT *, (SELECT max(CAST(order_date AS DATE)) FROM o) AS a FROM o) x
GROUP BY user_id, a""", o=USER_ORDERS_VIEW)


def _segment_sql() -> str:
    parts = []
    for label, rs, fs, ms in RFM_SEGMENTS:
        conds = [f"{c} IN ({', '.join(map(str, vals))})"
                 for c, vals in (("r_score", rs), ("f_score", fs), ("m_score", ms)) if vals]
        parts.append(f"WHEN {' AND '.join(conds)} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{RFM_FALLBACK}' END"


def _rfm_scoring_sql(best_is_five: bool) -> str:
    if best_is_five:
        r, f, m, u = "recency DESC", "frequency ASC", "monetary ASC", "user_id DESC NULLS LAST"
    else:
        r, f, m, u = "recency ASC", "frequency DESC", "monetary DESC", "user_id ASC NULLS LAST"
    return with_views(f"""
SELECT as_of_date, user_id, recency, frequency, monetary, r_score, f_score, m_score,
       {_segment_sql()} AS rfm_segment
FROM (
  SELECT *, CAST(ntile(5) OVER (ORDER BY {r}, {u}) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY {f}, {u}) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY {m}, {u}) AS INTEGER) AS m_score
  FROM rfm
) s""", rfm=RFM_SQL)


RFM_SCORING_SQL = _rfm_scoring_sql(False)
RFM_SCORING_FIVE_BEST_SQL = _rfm_scoring_sql(True)

COHORT_RETENTION_SQL = with_views("""
SELECT c.cohort_month,
       CAST((year(a.m) * 12 + month(a.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month))
            AS INTEGER) AS months_since,
       count(*) AS active_users,
       max(z.cohort_users) AS cohort_users
FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', session_start_timestamp) AS DATE) AS m
      FROM s WHERE user_id IS NOT NULL) a
JOIN (SELECT user_id, CAST(date_trunc('month', min(session_start_timestamp)) AS DATE) AS cohort_month
      FROM s WHERE user_id IS NOT NULL GROUP BY user_id) c ON c.user_id = a.user_id
JOIN (SELECT cohort_month, count(*) AS cohort_users FROM (
        SELECT user_id, CAST(date_trunc('month', min(session_start_timestamp)) AS DATE) AS cohort_month
        FROM s WHERE user_id IS NOT NULL GROUP BY user_id) q GROUP BY cohort_month) z
  ON z.cohort_month = c.cohort_month
GROUP BY 1, 2""", s=USER_SESSIONS_SQL)
