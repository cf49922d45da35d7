"""Learned models over user behaviour: purchase propensity and clusters.

Features are per-user aggregates computed by Spark; the models are Spark
ML estimators, trained and applied on the cluster. Train/hold-out splits
hash the user id, so they are random with respect to behaviour yet
reproducible across runs and executor losses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import latest_value, ntz_literal

PROPENSITY_EVENTS = ("page_view", "view_item", "add_to_cart", "begin_checkout",
                     "add_shipping_info", "add_payment_info", "purchase", "scroll",
                     "user_engagement", "select_item")


def _held_out(user: str = "user_id", folds: int = 5):
    return F.pmod(F.xxhash64(F.col(user)), F.lit(folds)) == 0


def propensity_features(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per-user behaviour before ``cutoff``: counts, recency, activity spread.

    Events are first reduced to one row per (user, session, day), so the
    distinct session and day counts expand only those tuples, not events.
    """
    before = events.filter(F.col("user_id").isNotNull()
                           & (F.col("event_timestamp") < ntz_literal(cutoff)))
    days_before = F.datediff(F.lit(cutoff.date()), F.to_date("event_timestamp"))
    per_day = (before.groupBy("user_id", "ga_session_id", days_before.alias("d"))
               .agg(*[F.count_if(F.col("event_name") == F.lit(n)).alias(f"n_{n}")
                      for n in PROPENSITY_EVENTS],
                    F.count(F.lit(1)).alias("n_events")))
    counts = ["n_events"] + [f"n_{n}" for n in PROPENSITY_EVENTS]
    return per_day.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count_distinct("ga_session_id").alias("n_sessions"),
        F.count_distinct("d").alias("n_days"),
        F.min("d").alias("recency_days"),
        F.max("d").alias("tenure_days"),
        F.sum(F.when(F.col("d") <= 7, F.col("n_events")).otherwise(0)).alias("n_last_7d"),
        F.sum(F.when(F.col("d") <= 30, F.col("n_events")).otherwise(0)).alias("n_last_30d"))


def purchase_propensity(events: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Chance of purchasing in the final ``horizon_days`` days, per user.

    The cutoff T is midnight ``horizon_days`` days before the latest event's
    date. Features use only rows before T; the label is a ``purchase`` row
    at or after T. A logistic regression on log-scaled, standardised
    features is fit on four fifths of the users and scores everyone; the
    other fifth is flagged ``held_out``. Without events the result is empty.
    """
    latest = latest_value(events, "event_timestamp")
    if latest is None:
        return events.sparkSession.createDataFrame(
            [], "user_id string, probability double, held_out boolean")
    cutoff = dt.datetime.combine(latest.date(), dt.time()) - dt.timedelta(days=horizon_days)
    feats = propensity_features(events, cutoff)
    labels = (events.filter((F.col("event_name") == F.lit("purchase"))
                     & (F.col("event_timestamp") >= ntz_literal(cutoff))
                     & F.col("user_id").isNotNull())
              .select("user_id").distinct().withColumn("label", F.lit(1.0)))
    cols = [c for c in feats.columns if c != "user_id"]
    data = (feats.join(labels, "user_id", "left")
            .select("user_id", F.coalesce("label", F.lit(0.0)).alias("label"),
                    *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols])
            .withColumn("held_out", _held_out()))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=50),
    ]).fit(data.filter(~F.col("held_out")))
    return (model.transform(data)
            .select("user_id", vector_to_array("probability")[1].alias("probability"),
                    "held_out"))


def customer_clusters(rfm_df: DataFrame, engagement: DataFrame, k: int = 4,
                      seed: int = 7) -> DataFrame:
    """Cluster buyers on log-scaled recency, frequency, monetary value and
    30-day engagement with k-means; a learned alternative to RFM labels."""
    e = engagement.select("user_id", "user_sessions_last_30d", "event_count_last_30d")
    data = (rfm_df.filter(F.col("user_id").isNotNull()).join(e, "user_id", "left")
            .select("user_id", "recency", "frequency", "monetary",
                    F.coalesce("user_sessions_last_30d", F.lit(0)).alias("sessions_30d"),
                    F.coalesce("event_count_last_30d", F.lit(0)).alias("events_30d")))
    cols = ["recency", "frequency", "monetary", "sessions_30d", "events_30d"]
    logged = data.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
                                .alias(f"l_{c}") for c in cols])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"l_{c}" for c in cols], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(logged)
    return (model.transform(logged)
            .select("user_id", F.col("cluster").cast("int").alias("cluster"), *cols))
