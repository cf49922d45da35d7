"""Continuous jobs over raw event files as they arrive.

Stateless jobs (flattening, deduplication) write to a Parquet file sink,
whose commit log makes output exactly-once across stops and restarts.

The session rollup is a stateful streaming aggregation: the state store
(checkpointed) holds every session's running values, and each micro-batch
upserts the sessions it changed into a versioned store.

Hourly revenue and event counts need distinct counts, which streaming
aggregations do not offer, and must count every row however late it
arrives, so they use no watermark. Each micro-batch writes its own *partial*
aggregates (counts, sums, one row per counted key) into a partition named by
the batch id, overwriting that partition if the batch is replayed after a
failure. The current result merges all partials in an ordinary batch
aggregation; every partial is mergeable, so the merged result equals the
batch job over all rows, whatever the arrival order.

Both stores can be compacted (:func:`compact_partials`): finished batches
are folded into one pre-merged partition that readers switch to atomically.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import micros_to_timestamp, money
from clickmart.operators.entities import FIRST_EVENT_ATTRIBUTES
from clickmart.operators.star import flatten_events
from clickmart.sources.landing import is_folder, raw_as_json
from clickmart.sources.raw import RAW_EVENT_SCHEMA


def read_event_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events arriving as Parquet files under ``path``.

    ``path`` may also name one file; its folder is then watched for that
    file name only.
    """
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def flatten_stream(stream: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True):
    """Flatten arriving events into an append-only Parquet sink."""
    w = (flatten_events(stream).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(w, available_now)


def _row_key(df: DataFrame):
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(body, 256))


def dedup_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep one copy of each exact repeated raw row, whenever it arrives.

    The deduplication state holds only a SHA-256 digest of each distinct row
    (its full JSON rendering), not the row itself. Nested columns become text before rows
    are shuffled, since text takes less room there.
    """
    keyed = raw_as_json(stream.withColumn("_row_key", _row_key(stream)))
    out = keyed.dropDuplicates(["_row_key"]).drop("_row_key")
    w = (out.writeStream.format("parquet").outputMode("append").option("compression", "zstd")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(w, available_now)


def partials_stream(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], store: str,
                    checkpoint: str, available_now: bool = True):
    """Write each micro-batch's partial aggregates to ``store/batch_id=<n>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


COMPACTED = "_compacted"


def _batch_ids(spark: SparkSession, store: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def _compactions(spark: SparkSession, store: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{COMPACTED}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("upto="))


def _read_range(spark: SparkSession, root: str, done: int | None,
                batches: list[int]) -> DataFrame | None:
    parts = []
    if done is not None:
        parts.append(spark.read.parquet(f"{root}/{COMPACTED}/upto={done}"))
    if batches:
        parts.append(spark.read.option("basePath", root)
                     .parquet(*[f"{root}/batch_id={b}" for b in batches]).drop("batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_partials(spark: SparkSession, store: str) -> DataFrame:
    """All partial aggregates: the latest compaction plus every later batch.

    Batches folded into a compaction are skipped (not deleted), so a reader
    never counts a batch twice, whether or not compaction has run.
    """
    root = store.rstrip("/")
    done = _compactions(spark, root)
    upto = done[-1] if done else None
    later = [b for b in _batch_ids(spark, root) if upto is None or b > upto]
    df = _read_range(spark, root, upto, later)
    return df if df is not None else spark.read.parquet(root)


def compact_partials(spark: SparkSession, store: str,
                     combine: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the batches written so far into one pre-merged partition.

    ``combine`` merges partial rows into partial rows of the same schema.
    The fold covers the previous compaction and exactly the batches listed
    when it starts; it is written under a temporary name and renamed to
    ``upto=<last batch id>`` when complete, so readers switch to it
    atomically while the stream keeps adding batches. Returns the last
    folded batch id, or None when there was nothing new.
    """
    root = store.rstrip("/")
    done = _compactions(spark, root)
    prev = done[-1] if done else None
    todo = [b for b in _batch_ids(spark, root) if prev is None or b > prev]
    if not todo:
        return None
    upto = todo[-1]
    tmp = f"{root}/{COMPACTED}/.writing-{upto}"
    combine(_read_range(spark, root, prev, todo)).write.mode("overwrite").parquet(tmp)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.rename(src, jvm.org.apache.hadoop.fs.Path(f"{root}/{COMPACTED}/upto={upto}"))
    return upto


# Partial and merge steps of the aggregating jobs.

def hourly_revenue_partial(batch: DataFrame) -> DataFrame:
    """Per (event hour, browser): purchase rows and item revenue of one batch."""
    p = batch.filter(F.lower("event_name") == F.lit("purchase"))
    item_rev = F.aggregate("items", F.lit(0).cast("decimal(38,6)"),
                           lambda acc, x: acc + F.coalesce(money(x["item_revenue_in_usd"]),
                                                           F.lit(0)))
    us = F.col("event_timestamp")
    return (p.select(micros_to_timestamp(us - F.pmod(us, F.lit(3_600_000_000))).alias("window_start"),
                     F.col("user_pseudo_id").alias("buyer"),
                     F.coalesce(item_rev, F.lit(0)).alias("revenue"))
            .groupBy("window_start", "buyer")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("revenue").cast("decimal(38,6)").alias("revenue")))


def hourly_revenue_combine(partials: DataFrame) -> DataFrame:
    """Merge hourly partials into partials of the same shape."""
    return (partials.groupBy("window_start", "buyer")
            .agg(F.sum("purchases").cast("bigint").alias("purchases"),
                 F.sum("revenue").cast("decimal(38,6)").alias("revenue")))


def hourly_revenue_merge(partials: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct buyers per event hour."""
    return (hourly_revenue_combine(partials)
            .groupBy("window_start")
            .agg(F.sum("purchases").cast("bigint").alias("purchases"),
                 F.sum("revenue").cast("double").alias("revenue"),
                 F.count("buyer").alias("buyers")))


def event_counts_partial(batch: DataFrame) -> DataFrame:
    """Per (shard, event name, browser): rows of one batch."""
    return (batch.groupBy("event_date", "event_name", F.col("user_pseudo_id").alias("browser"))
            .agg(F.count(F.lit(1)).alias("events")))


def event_counts_combine(partials: DataFrame) -> DataFrame:
    """Merge event-count partials into partials of the same shape."""
    return (partials.groupBy("event_date", "event_name", "browser")
            .agg(F.sum("events").cast("bigint").alias("events")))


def event_counts_merge(partials: DataFrame) -> DataFrame:
    """Events and distinct browsers per shard date and event name."""
    return (event_counts_combine(partials)
            .groupBy("event_date", "event_name")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.count("browser").alias("browsers")))




SESSION_COLUMNS = ("user_id", "ga_session_id", "session_start_timestamp",
                   "session_end_timestamp", "device_category", "session_source",
                   "session_medium", "session_campaign", "landing_page", "country", "event_count")


def session_rollup_stream(stream: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True):
    """Maintain sessions from arriving events and upsert the updated ones.

    A streaming aggregation keyed by (browser, session id) keeps each
    session's running start, end, first-event attributes, greatest country
    and event count in the checkpointed state store; with no watermark a late
    event still updates its session. Each micro-batch emits only the sessions
    it changed (update mode), written as that batch's version under
    ``store/batch_id=<n>``; a replayed batch rewrites the same version, and
    :func:`latest_sessions` reads the newest version of every session.
    """
    e = flatten_events(stream)
    agg = (e.groupBy("user_id", "ga_session_id")
           .agg(F.min("event_timestamp").alias("s"), F.max("event_timestamp").alias("e"),
                F.min(F.struct(F.col("event_timestamp").alias("t"), F.col("event_id").alias("i"),
                               *[F.col(c) for c in FIRST_EVENT_ATTRIBUTES])).alias("f"),
                F.max("country").alias("country"), F.count(F.lit(1)).alias("n")))
    sessions = agg.select(
        "user_id", "ga_session_id", F.col("s").alias("session_start_timestamp"),
        F.col("e").alias("session_end_timestamp"),
        F.col("f.device_category").alias("device_category"),
        F.col("f.source").alias("session_source"), F.col("f.medium").alias("session_medium"),
        F.col("f.campaign_name").alias("session_campaign"),
        F.col("f.page_location").alias("landing_page"), "country",
        F.col("n").alias("event_count"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("version", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch_id={batch_id}"))

    w = (sessions.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint))
    return _run(w, available_now)


def latest_sessions_combine(versions: DataFrame) -> DataFrame:
    """Keep the newest version of each session (a partial of the same shape)."""
    row = F.struct(*[F.col(c) for c in SESSION_COLUMNS], F.col("version"))
    return (versions.groupBy("user_id", "ga_session_id")
            .agg(F.max_by(row, F.col("version")).alias("r")).select("r.*"))


def latest_sessions(versions: DataFrame) -> DataFrame:
    """Current sessions from the upserted versions."""
    return latest_sessions_combine(versions).select(*SESSION_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw ``shop_events`` table, for the
# final result after the whole stream.

STREAM_HOURLY_REVENUE_SQL = """
SELECT make_timestamp(event_timestamp - (event_timestamp % 3600000000)) AS window_start,
       count(*) AS purchases,
       CAST(sum(coalesce(list_sum(list_transform(items,
            lambda x: CAST(x.item_revenue_in_usd AS DECIMAL(18,6)))), 0)) AS DOUBLE) AS revenue,
       count(DISTINCT user_pseudo_id) AS buyers
FROM shop_events
WHERE lower(event_name) = 'purchase'
GROUP BY 1"""

STREAM_EVENT_COUNTS_SQL = """
SELECT event_date, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS browsers
FROM shop_events
GROUP BY event_date, event_name"""
