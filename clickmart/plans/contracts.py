"""Declared contracts of the published gold marts.

Column names, order and Spark types; columns that must not hold NULLs;
column sets that must be unique (NULLs skipped). A mart is published only
if it satisfies its contract.
"""

from __future__ import annotations

from clickmart.operators.quality import RFM_SCORING_CONTRACT, MartContract

D = "decimal(18,3)"
TS = "timestamp_ntz"

_ATTRIBUTION = MartContract(
    columns=(("purchase_id", "string"), ("user_id", "string"), ("purchase_revenue", "float"),
             ("purchase_timestamp", TS), ("touchpoint_timestamp", TS),
             ("touchpoint_source", "string"), ("touchpoint_medium", "string")),
    not_null=("purchase_id", "purchase_revenue", "purchase_timestamp", "touchpoint_timestamp",
              "touchpoint_source", "touchpoint_medium"))

_CAMPAIGN = MartContract(
    columns=(("session_source", "string"), ("session_medium", "string"), ("total_revenue", D),
             ("total_users", "int"), ("converting_users", "int"), ("average_order_value", D)),
    not_null=("session_source", "session_medium", "total_revenue", "total_users",
              "converting_users", "average_order_value"),
    unique=(("session_source", "session_medium"),))

_FUNNEL = MartContract(
    columns=(("as_of_date", "date"), ("source", "string"), ("medium", "string"),
             ("sessions_with_view_item", "int"), ("sessions_with_add_to_cart", "int"),
             ("sessions_with_begin_checkout", "int"), ("sessions_with_add_shipping", "int"),
             ("sessions_with_add_payment", "int"), ("sessions_with_purchase", "int")),
    not_null=("as_of_date", "sessions_with_view_item", "sessions_with_add_to_cart",
              "sessions_with_begin_checkout", "sessions_with_add_shipping",
              "sessions_with_add_payment", "sessions_with_purchase"),
    unique=(("source", "medium"),))

MART_CONTRACTS: dict[str, MartContract] = {
    "conversion_funnel": _FUNNEL,
    "funnel_kpis": MartContract(
        columns=(("as_of_date", "date"), ("high_intent_users_overall", "int"),
                 ("browse_to_buy_overall", "double"), ("browse_to_buy_new", "double"),
                 ("browse_to_buy_returning", "double"), ("rate_cart_to_checkout", "double"),
                 ("rate_checkout_to_shipping", "double"), ("rate_shipping_to_payment", "double"),
                 ("dropoff_rate_at_shipping", "double")),
        not_null=("as_of_date", "high_intent_users_overall")),
    "first_touch_attribution": _ATTRIBUTION,
    "last_touch_attribution": _ATTRIBUTION,
    "first_touch_ltv": MartContract(
        columns=(("session_source", "string"), ("session_medium", "string"),
                 ("acquired_customers", "int"), ("total_purchase_value_from_cohort", D),
                 ("average_ltv_by_channel", D)),
        not_null=("session_source", "session_medium", "acquired_customers",
                  "total_purchase_value_from_cohort", "average_ltv_by_channel"),
        unique=(("session_source", "session_medium"),)),
    "campaign_performance": _CAMPAIGN,
    "acquisition_device_cohorts": MartContract(
        columns=(("acquisition_device", "string"), ("acquisition_month", "date"),
                 ("months_since_acquisition", "int"), ("total_revenue", D), ("orders", "int"),
                 ("purchasers", "int")),
        not_null=("acquisition_device", "acquisition_month", "total_revenue", "orders",
                  "purchasers"),
        unique=(("acquisition_device", "acquisition_month", "months_since_acquisition"),)),
    "user_device_segments": MartContract(
        columns=(("user_id", "string"), ("dominant_device", "string"), ("total_revenue", D),
                 ("spend_quartile", "int"), ("total_sessions", "int"), ("segment_name", "string")),
        not_null=("total_revenue", "spend_quartile", "total_sessions"),
        unique=(("user_id",),)),
    "rfm": MartContract(
        columns=(("user_id", "string"), ("recency", "int"), ("frequency", "int"),
                 ("monetary", D), ("as_of_date", "date"), ("max_purchase_date", "date")),
        not_null=("recency", "frequency", "monetary", "as_of_date", "max_purchase_date"),
        unique=(("user_id",),)),
    "rfm_scoring": MartContract(
        columns=RFM_SCORING_CONTRACT.columns,
        not_null=tuple(c for c in RFM_SCORING_CONTRACT.not_null if c != "user_id"),
        unique=RFM_SCORING_CONTRACT.unique),
    "engagement_intensity": MartContract(
        columns=(("as_of_date", "date"), ("user_id", "string"), ("days_since_last_session", "int"),
                 ("user_sessions_last_30d", "int"), ("unique_active_days_last_30d", "int"),
                 ("avg_session_duration_last_30d_secs", "double"),
                 ("median_inter_session_gap_hours", "double"), ("event_count_last_30d", "int"),
                 ("avg_events_per_session_last_30d", "double")),
        not_null=("as_of_date", "user_sessions_last_30d", "unique_active_days_last_30d",
                  "avg_session_duration_last_30d_secs", "event_count_last_30d"),
        unique=(("user_id",),)),
    "item_interactions": MartContract(
        columns=(("as_of_date", "date"), ("user_id", "string"),
                 ("cart_to_view_ratio_last_30d", "double"), ("abandoned_cart_value_last_30d", D),
                 ("avg_price_of_items_carted_last_30d", D),
                 ("last_carted_category_last_30d", "string"),
                 ("views_per_category_last_30d", "double")),
        not_null=("as_of_date",),
        unique=(("user_id",),)),
}
