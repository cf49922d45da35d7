"""Physical plans: no Cartesian products, nested-loop joins or Python UDFs."""

from __future__ import annotations

import re

import pytest

from clickmart.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [jobs.last_touch_attribution, jobs.first_touch_attribution, jobs.purchase_touchpoints,
        jobs.user_sessions, jobs.campaign_performance, jobs.item_interactions,
        jobs.engagement_intensity, jobs.user_device_segments, jobs.acquisition_device_cohorts,
        jobs.daily_site_kpis, jobs.country_revenue, jobs.multi_touch_paths]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_pairwise_or_python_operators(spark, sf_small, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [f for f in FORBIDDEN if f in plan]


def test_scan_prunes_nested_columns(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = jobs.last_touch_attribution(spark, sf_small)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = set(re.findall(r"ReadSchema: (struct<[^\n]*)", plan))
    assert schemas and all("geo" not in s and "item_name" not in s for s in schemas)
    assert any("items:array<struct<item_revenue_in_usd:double>>" in s for s in schemas)


@pytest.mark.parametrize("job", [jobs.last_touch_attribution, jobs.first_touch_attribution])
def test_attribution_reads_the_export_twice(spark, sf_small, job):
    df = job(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall("FileScan parquet", final)) <= 2


def test_suite_reports_what_each_declared_rule_finds(spark, data_dir, tmp_path):
    from clickmart.plans import marts, suite
    from clickmart.plans.data import ShopData
    t = marts.build_tables(spark, ShopData(spark, f"{data_dir}/sf0.001").raw, str(tmp_path))
    t["user_orders"] = t["user_orders"].selectExpr("* EXCEPT (order_date)", "DATE(NULL) AS order_date")
    rows = {r.check: r for r in suite.quality_suite(t).collect()}
    assert len(rows) >= 110
    assert rows["user_orders_order_date_not_null"].violations == t["user_orders"].count() > 0
    assert rows["user_orders_event_id_known"].status == "pass"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_purchases_repeated_for_each_day_are_shuffled(spark, sf_small):
    plan = plan_of(jobs.purchase_touchpoints(spark, sf_small))
    assert re.search(r"SortMergeJoin \[user_id#\d+, day#", plan)


def test_interest_meets_similar_items_in_all_tasks(spark, sf_small):
    below = plan_of(jobs.recommend_items(spark, sf_small)).split("Generate inline(others", 1)[1]
    assert re.search(r"\w+Join", below)[0] == "SortMergeJoin"
