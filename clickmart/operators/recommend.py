"""Item recommendations learned from what browsers viewed, carted and bought.

Items are alike if browsers turn from one to the other: every interaction is paired with
the next few of the same browser and day, so pairs grow with the interactions and not
with the square of a history, and no task sorts more than one browser's day. A browser's
candidates are what it was interested in, items like those, and popular items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions import latest_value, ntz_literal

INTEREST = {"view_item": 1.0, "add_to_cart": 2.0, "purchase": 2.0}
NEXT = 5  # later interactions that an interaction is paired with
ALIKE = 50  # similar items kept of each item
CAUTION = 5.0  # meetings of two items that count as chance
# How much each reason to recommend an item counts.
OWN_SHARE, ALIKE_SHARE, POPULAR_SHARE = 1.0, 3.0, 1.0


def interactions(items: DataFrame) -> DataFrame:
    """(user_id, item_id, at, kind) of item rows that carry their event's name."""
    named = F.trim("item_id")
    return (items.select(F.col("user_uid").alias("user_id"), "item_id",
                         F.col("event_timestamp").alias("at"), F.lower("event_name").alias("kind"))
            .filter(F.col("kind").isin(*INTEREST) & F.col("user_id").isNotNull()
                    & (named != "") & (named != "(not set)")))


def items_alike(seen: DataFrame) -> DataFrame:
    """(item_id, other, likeness): the ``ALIKE`` items most like each item.

    Likeness is how often two items meet, relative to how often each meets any other.
    """
    day = Window.partitionBy("user_id", F.to_date("at")).orderBy("at", "item_id", "kind")
    pairs = (seen.withColumn("next", F.collect_list("item_id").over(day.rowsBetween(1, NEXT)))
             .select("item_id", F.explode(F.array_distinct("next")).alias("other"))
             .filter("item_id != other"))
    met = (pairs.select(F.least("item_id", "other").alias("a"), F.greatest("item_id", "other").alias("b"))
           .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    both = met.select(F.col("a").alias("item_id"), F.col("b").alias("other"), "n").unionByName(
        met.select(F.col("b").alias("item_id"), F.col("a").alias("other"), "n"))
    total = both.groupBy("item_id").agg(F.sum("n").alias("all"))
    likeness = F.col("n") / (F.sqrt(F.col("all") * F.col("others")) + CAUTION)
    ranked = (both.join(total, "item_id")
              .join(total.select(F.col("item_id").alias("other"), F.col("all").alias("others")), "other")
              .select("item_id", "other", likeness.alias("likeness")))
    best = Window.partitionBy("item_id").orderBy(F.desc("likeness"), "other")
    return ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= ALIKE) \
        .drop("rank")


def _interest() -> Column:
    return F.create_map(*[F.lit(v) for pair in INTEREST.items() for v in pair])[F.col("kind")]


def recommend_items(items: DataFrame, until: dt.datetime | None = None, k: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score): ``k`` items for each browser that showed interest.

    ``items`` are line items with their event's name; those before ``until`` count, by
    default all but the last seven days. A browser gets no item that it bought, and fewer
    than ``k`` only if fewer remain. The score adds the browser's own interest in the item,
    its interest in similar items and the item's popularity, each as a share.
    """
    seen = interactions(items)
    if until is None:
        latest = latest_value(items, "event_timestamp") or dt.datetime(1970, 1, 8)
        until = dt.datetime.combine(latest.date(), dt.time()) - dt.timedelta(days=7)
    seen = seen.filter(F.col("at") < ntz_literal(until))
    own = seen.groupBy("user_id", "item_id").agg(
        F.sum(_interest()).alias("interest"), F.max(F.col("kind") == "purchase").alias("bought"))
    users = own.groupBy("user_id").agg(F.sum("interest").alias("whole"),
                                       F.count_if("bought").alias("n_bought"))
    shares = own.join(users, "user_id").select(
        "user_id", "item_id", (F.col("interest") / F.col("whole")).alias("share"), "bought")
    # One row per item with its list, so the browsers' rows are dealt to all tasks and only
    # then meet up to ALIKE items each.
    lists = items_alike(seen).groupBy("item_id").agg(
        F.collect_list(F.struct("other", "likeness")).alias("others"))
    alike = (shares.hint("merge").join(lists, "item_id")
             .select("user_id", "share", F.inline("others"))
             .select("user_id", F.col("other").alias("item_id"),
                     (F.col("share") * F.col("likeness") * ALIKE_SHARE).alias("score")))

    # Popular items by rank: a browser that bought n items needs the first k + n at most.
    popular = own.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    top = popular.agg(F.max("n")).first()[0] or 1
    longest = k + (users.agg(F.max("n_bought")).first()[0] or 0)
    popular = popular.withColumn("popularity", F.col("n") / F.lit(top) * POPULAR_SHARE)
    first = popular.orderBy(F.desc("n"), "item_id").limit(longest)
    first = first.withColumn("place", F.row_number().over(Window.orderBy(F.desc("n"), "item_id")))
    places = F.sequence(F.lit(1), (F.lit(k) + F.col("n_bought")).cast("int"))
    filling = (users.select("user_id", F.explode(places).alias("place"))
               .join(first, "place").select("user_id", "item_id", F.lit(0.0).alias("score")))
    found = (shares.select("user_id", "item_id", (F.col("share") * OWN_SHARE).alias("score"))
             .unionByName(alike).unionByName(filling)
             .groupBy("user_id", "item_id").agg(F.sum("score").alias("score"))
             .join(shares.filter("bought").select("user_id", "item_id"), ["user_id", "item_id"],
                   "left_anti")
             .join(popular.select("item_id", "popularity"), "item_id")
             .select("user_id", "item_id", (F.col("score") + F.col("popularity")).alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score"))
