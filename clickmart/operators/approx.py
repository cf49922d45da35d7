"""Approximate aggregates for dashboards over very large event volumes.

Distinct browsers use HyperLogLog++ sketches, duration quantiles use
Greenwald-Khanna summaries; both merge partially per task, so memory per
group is fixed however many rows a group holds. Top items are counted
exactly with a partial aggregate and ranked with a per-task top-k, which
is already bounded and cheaper than a sketch at item cardinalities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import normalize_channel, seconds_crossed

QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct browsers per shard date and normalised channel."""
    return (events.filter(F.col("user_id").isNotNull())
            .groupBy("event_date", normalize_channel("source").alias("source"),
                     normalize_channel("medium").alias("medium"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of session duration per device.

    Durations are whole-second boundaries crossed; each estimate is a value
    present in its group with rank error at most ``1 / accuracy``.
    """
    d = seconds_crossed("session_start_timestamp", "session_end_timestamp").cast("double")
    q = F.percentile_approx(d, list(QUANTILES), accuracy)
    return (sessions.groupBy("device_category")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("device_category", "sessions", F.col("q")[0].alias("p50_secs"),
                    F.col("q")[1].alias("p90_secs"), F.col("q")[2].alias("p99_secs")))


def approx_top_viewed_items(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed items with their view counts."""
    views = (raw.filter(F.col("event_name") == F.lit("view_item"))
             .select(F.explode("items").alias("it"))
             .select(F.col("it.item_id").alias("item_id"))
             .filter(F.col("item_id").isNotNull()))
    return (views.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_views"))
            .orderBy(F.col("est_views").desc(), F.col("item_id")).limit(k))
