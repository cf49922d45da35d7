"""The declared test suite over star, silver and gold tables.

One row per check: its name, table, severity, violation count and status
('pass', or the severity when violated). The checks read stored tables (the
star, silver entities and published marts of a mart build) a few at a time, so no
mart is computed again and the driver never plans the whole suite at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.reports import in_turn
from clickmart.operators import quality
from clickmart.operators.quality import (
    check_accepted_values,
    check_expression,
    check_grain,
    check_not_blank,
    check_not_null,
    check_relationship,
    check_unique,
)

E, W = "error", "warn"

DEVICE = "device_category IN ('desktop', 'mobile', 'tablet')"
UNTIL_TODAY = ("snapshot_not_in_future", W, "as_of_date <= current_date()")
TOUCH = [("revenue_non_negative", E, "purchase_revenue >= 0")]
TOUCH_FILLED = "purchase_id user_id purchase_revenue purchase_timestamp touchpoint_timestamp"

# Rules on how the columns of an entity or mart agree: (table, rule, severity, expression
# that must not be false). They make up the rule report and are part of the suite.
CONSISTENCY = [
    ("user_orders", "device_accepted", E, DEVICE),
    ("acquisition_device_cohorts", "device_accepted", E,
     DEVICE.replace("device_category", "acquisition_device")),
    ("acquisition_device_cohorts", "orders_exceed_purchasers", E, "orders >= purchasers"),
    ("acquisition_device_cohorts", "revenue_matches_orders", W,
     "(orders = 0 AND total_revenue = 0) OR (orders > 0 AND total_revenue > 0)"),
    ("user_device_segments", "device_accepted", E,
     DEVICE.replace("device_category", "dominant_device")),
    ("campaign_performance", "converting_less_than_total", E, "converting_users <= total_users"),
    ("campaign_performance", "revenue_matches_conversions", W,
     "total_revenue = 0 OR (total_revenue > 0 AND converting_users > 0)"),
    ("first_touch_ltv", "avg_ltv_calculation_correct", W,
     "abs(average_ltv_by_channel - total_purchase_value_from_cohort / nullif(acquired_customers, 0)) "
     "< 0.01"),
    ("rfm", "valid_rfm_metrics", E, "recency >= 0 AND frequency >= 0 AND monetary >= 0"),
    ("rfm", "recency_matches_calculation", W, "recency = datediff(as_of_date, max_purchase_date)"),
    ("rfm_scoring", "all_customers_segmented", W, "rfm_segment != 'other'"),
    ("engagement_intensity", "events_per_session_logical", W,
     "event_count_last_30d >= user_sessions_last_30d"),
    ("item_interactions", "abandoned_cart_nonnegative", E, "abandoned_cart_value_last_30d >= 0"),
]

# Columns without NULLs, by table.
FILLED = {
    "conversion_events": "purchase_id user_id ga_session_id purchase_revenue distinct_item_count",
    "user_orders": "event_id order_date user_id ga_session_id",
    "user_sessions": "user_id ga_session_id session_start_timestamp session_end_timestamp "
                     "device_category",
    "acquisition_touchpoints": "user_id session_source session_medium",
    "purchase_touchpoints": "purchase_id user_id purchase_timestamp",
    "first_touch_attribution": TOUCH_FILLED,
    "last_touch_attribution": TOUCH_FILLED,
}

# Rules for each row, by table: (name, severity, expression that must not be false).
RULES = {
    "conversion_events": [("item_count_non_negative", E, "distinct_item_count >= 0")],
    "user_orders": [("revenue_non_negative", E, "revenue >= 0"),
                    ("products_non_negative", E, "distinct_products >= 0")],
    "first_touch_attribution": TOUCH,
    "last_touch_attribution": TOUCH,
    "acquisition_device_cohorts": [
        ("revenue_non_negative", E, "total_revenue >= 0"), ("orders_non_negative", E, "orders >= 0"),
        ("purchasers_non_negative", E, "purchasers >= 0")],
    "user_device_segments": [
        ("revenue_non_negative", W, "total_revenue >= 0")],
    "campaign_performance": [
        ("revenue_non_negative", W, "total_revenue >= 0"),
        ("source_not_blank", E, "trim(session_source) != ''"),
        ("medium_not_blank", E, "trim(session_medium) != ''"),
        ("users_non_negative", E, "total_users >= 0"),
        ("converting_users_non_negative", E, "converting_users >= 0"),
        ("order_value_non_negative", E, "average_order_value >= 0")],
    "first_touch_ltv": [
        ("revenue_needs_customers", W, "(acquired_customers > 0 AND total_purchase_value_from_cohort "
         ">= 0) OR (acquired_customers = 0 AND total_purchase_value_from_cohort = 0)"),
        ("source_not_blank", E, "trim(session_source) != ''"),
        ("medium_not_blank", E, "trim(session_medium) != ''"),
        ("customers_non_negative", E, "acquired_customers >= 0"),
        ("value_non_negative", E, "total_purchase_value_from_cohort >= 0"),
        ("mean_non_negative", E, "average_ltv_by_channel >= 0")],
    "rfm": [("purchase_before_snapshot", E, "max_purchase_date <= as_of_date"),
            UNTIL_TODAY],
    "funnel_kpis": [("high_intent_non_negative", E, "high_intent_users_overall >= 0"), UNTIL_TODAY],
    "item_interactions": [
        ("cart_to_view_ratio_non_negative", W, "cart_to_view_ratio_last_30d >= 0"),
        ("carted_price_non_negative", E, "avg_price_of_items_carted_last_30d >= 0"),
        ("views_per_category_non_negative", W, "views_per_category_last_30d >= 0"), UNTIL_TODAY],
    "engagement_intensity": [("recency_non_negative", W, "days_since_last_session >= 0"),
                             UNTIL_TODAY],
}

# Column sets that identify a row, by table.
GRAINS = {
    "conversion_events": ["purchase_id"], "acquisition_touchpoints": ["user_id"],
    "acquisition_device_cohorts": ["acquisition_device acquisition_month months_since_acquisition"],
    "campaign_performance": ["session_source session_medium"],
    "first_touch_ltv": ["session_source session_medium"],
    "conversion_funnel": ["as_of_date source medium"],
    "first_touch_attribution": ["purchase_id", "purchase_id user_id"],
    "last_touch_attribution": ["purchase_id", "purchase_id user_id"],
    "rfm": ["user_id as_of_date"], "rfm_scoring": ["user_id as_of_date"],
    "item_interactions": ["user_id as_of_date"], "engagement_intensity": ["user_id as_of_date"],
}

# (table, column, table that must know its values, column there)
LINKS = [
    ("user_orders", "event_id", "events", "event_id"),
    ("acquisition_touchpoints", "user_id", "users", "user_id"),
    ("purchase_touchpoints", "purchase_id", "conversion_events", "purchase_id"),
    ("user_device_segments", "user_id", "users", "user_id"),
    ("first_touch_attribution", "purchase_id", "purchase_touchpoints", "purchase_id"),
    ("last_touch_attribution", "purchase_id", "purchase_touchpoints", "purchase_id"),
    ("rfm_scoring", "user_id", "rfm", "user_id"),
    ("item_interactions", "user_id", "users", "user_id"),
    ("engagement_intensity", "user_id", "users", "user_id"),
]


def rule_counts(t: dict[str, DataFrame], rules: list[tuple[str, str, str, str]]) -> DataFrame:
    """(model, rule, severity, violations) of row rules, from one aggregation of each table."""
    parts = []
    for table in dict.fromkeys(r[0] for r in rules):
        counts = t[table].agg(F.array(*[F.struct(
            F.lit(table).alias("model"), F.lit(name).alias("rule"), F.lit(severity).alias("severity"),
            F.count_if(~F.coalesce(F.expr(rule), F.lit(True))).alias("violations"))
            for model, name, severity, rule in rules if model == table]).alias("r"))
        parts.append(counts.select(F.inline("r")))
    return in_turn(parts)


def row_checks(t: dict[str, DataFrame]) -> DataFrame:
    """Outcomes of FILLED, RULES and CONSISTENCY."""
    rules = [(table, f"{c}_not_null", E, f"{c} IS NOT NULL")
             for table, columns in FILLED.items() for c in columns.split()]
    rules += [(table, *rule) for table, own in RULES.items() for rule in own] + CONSISTENCY
    return rule_counts(t, rules).select(
        F.concat_ws("_", "model", "rule").alias("check"), F.col("model").alias("table"), "severity",
        "violations", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
        .alias("status"))


def mart_rules(t: dict[str, DataFrame]) -> DataFrame:
    """How many rows of entities and marts break each rule on their consistency.

    Besides CONSISTENCY: purchases of touchpoints must be known, and attribution has one row
    per purchase and browser.
    """
    def counted(model: str, rule: str, rows: DataFrame, violations: str) -> DataFrame:
        return rows.agg(F.expr(f"coalesce({violations}, 0)").alias("violations")).select(
            F.lit(model).alias("model"), F.lit(rule).alias("rule"), F.lit(E).alias("severity"),
            "violations")
    unknown = t["purchase_touchpoints"].filter("purchase_id IS NOT NULL").join(
        t["conversion_events"].select("purchase_id"), "purchase_id", "left_anti")
    parts = [counted("purchase_touchpoints", "purchase_linked", unknown, "count(1)")]
    for model in ("first_touch_attribution", "last_touch_attribution"):
        sizes = t[model].groupBy("purchase_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted(model, "confirm_grain", sizes.filter("n > 1"), "sum(n)"))
    return rule_counts(t, CONSISTENCY).unionByName(in_turn(parts))


def quality_suite(t: dict[str, DataFrame]) -> DataFrame:
    """Run the declared checks over built tables (as ``build_tables`` returns)."""
    users, events, item_dim = t["users"], t["events"], t["items"]
    s, c, o = t["user_sessions"], t["conversion_events"], t["user_orders"]
    a, p = t["acquisition_touchpoints"], t["purchase_touchpoints"]
    funnel, kpis = t["conversion_funnel"], t["funnel_kpis"]
    first, last = t["first_touch_attribution"], t["last_touch_attribution"]
    cohorts, devices = t["acquisition_device_cohorts"], t["user_device_segments"]
    scoring = t["rfm_scoring"]
    lb = F.make_dt_interval(F.lit(29))
    checks = [
        ("users_user_id_not_null", "users", E, check_not_null(users, "user_id")),
        ("users_user_id_unique", "users", E, check_unique(users, ["user_id"])),
        ("events_event_id_not_null", "events", E, check_not_null(events, "event_id")),
        ("events_event_id_unique", "events", E, check_unique(events, ["event_id"])),
        ("items_item_id_unique", "items", E, check_unique(item_dim, ["item_id"])),
        ("sessions_grain", "user_sessions", E, quality.check_grain(s, ["user_id", "ga_session_id"])),
        ("sessions_end_after_start", "user_sessions", E,
         check_expression(s, F.col("session_end_timestamp") >= F.col("session_start_timestamp"))),
        ("sessions_have_events", "user_sessions", E, check_expression(s, F.col("event_count") >= 1)),
        ("sessions_device_values", "user_sessions", E,
         check_accepted_values(s, "device_category", quality.DEVICE_CATEGORIES)),
        ("sessions_user_known", "user_sessions", E, check_relationship(s, "user_id", users, "user_id")),
        ("conversions_grain", "conversion_events", E, quality.check_purchase_grain(c)),
        ("conversions_revenue_non_negative", "conversion_events", E,
         check_expression(c, F.col("purchase_revenue") >= 0)),
        ("conversions_event_known", "conversion_events", E,
         check_relationship(c, "purchase_id", events, "event_id")),
        ("orders_event_id_unique", "user_orders", E, check_unique(o, ["event_id"])),
        ("orders_units_at_least_one", "user_orders", E, check_expression(o, F.col("total_items") >= 1)),
        ("orders_products_within_units", "user_orders", E,
         check_expression(o, F.col("distinct_products") <= F.col("total_items"))),
        ("acquisition_source_not_blank", "acquisition_touchpoints", E,
         check_not_blank(a, "session_source")),
        ("acquisition_medium_not_blank", "acquisition_touchpoints", E,
         check_not_blank(a, "session_medium")),
        ("touchpoints_within_lookback", "purchase_touchpoints", E, check_expression(
            p, (F.col("touchpoint_timestamp") >= F.col("purchase_timestamp") - lb)
            & (F.col("touchpoint_timestamp") < F.col("purchase_timestamp")))),
        ("touchpoints_grain", "purchase_touchpoints", E, quality.check_touchpoint_grain(p)),
        ("funnel_never_rises", "conversion_funnel", E, quality.check_funnel_monotonic(funnel)),
        ("funnel_rates_bounded", "funnel_kpis", E, quality.check_rate_bounds(kpis)),
        ("first_touch_precedes_purchase", "first_touch_attribution", E, check_expression(
            first, F.col("touchpoint_timestamp") < F.col("purchase_timestamp"))),
        ("last_touch_precedes_purchase", "last_touch_attribution", E, check_expression(
            last, F.col("touchpoint_timestamp") < F.col("purchase_timestamp"))),
        ("cohorts_months_non_negative", "acquisition_device_cohorts", E,
         check_expression(cohorts, F.col("months_since_acquisition") >= 0)),
        ("device_quartile_range", "user_device_segments", E,
         check_expression(devices, F.col("spend_quartile").between(1, 4))),
        ("device_quartile_order", "user_device_segments", E, quality.check_bucket_order(
            devices, "dominant_device", "spend_quartile", "total_revenue", "user_id")),
        ("rfm_scores_in_range", "rfm_scoring", E, check_expression(
            scoring, F.col("r_score").between(1, 5) & F.col("f_score").between(1, 5)
            & F.col("m_score").between(1, 5))),
        ("rfm_segment_diversity", "rfm_scoring", E,
         quality.check_min_distinct(scoring, "rfm_segment", 5)),
    ]
    checks += [(f"{table}_{'_'.join(key.split())}_unique", table, E,
                (check_grain if " " in key else check_unique)(t[table], key.split()))
               for table, keys in GRAINS.items() for key in keys]
    checks += [(f"{table}_{col}_known", table, E, check_relationship(t[table], col, t[parent], key))
               for table, col, parent, key in LINKS]
    return quality.run_checks(checks).unionByName(row_checks(t))


