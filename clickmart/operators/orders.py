"""Orders beyond their headers: refunds, and items bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import event_id, micros_to_timestamp, money, round_money, safe_divide
from clickmart.sources.scratch import Scratch


def _given(c: Column) -> Column:
    """``c``, or NULL where it is blank or a placeholder."""
    return F.when((F.trim(c) != "") & (c != "(not set)"), c)


def _item_total(field: str) -> Column:
    amounts = F.transform("items", lambda i: F.coalesce(money(i[field]), F.lit(0))
                          .cast("decimal(18,6)"))
    return F.coalesce(F.aggregate(amounts, F.lit(0).cast("decimal(28,6)"),
                                  lambda total, x: (total + x).cast("decimal(28,6)")), F.lit(0))


def order_refund_ledger(raw: DataFrame) -> DataFrame:
    """Gross, refunded and net revenue of every order.

    An order is a transaction id, or a single event where none was given. Rows that
    repeat an event with the same transaction and items count once. An order that was
    submitted again keeps the revenue of its earliest submission; all its refunds
    count. Refunds without an order keep a row with 0 submissions.
    """
    rows = (raw.select(F.lower("event_name").alias("name"), event_id().alias("event_id"),
                       F.col("ecommerce.transaction_id").alias("transaction_id"), "items",
                       "event_timestamp", "user_pseudo_id")
            .filter(F.col("name").isin("purchase", "refund"))
            .groupBy("name", "event_id", "transaction_id", "items")
            .agg(F.min("event_timestamp").alias("at"), F.min("user_pseudo_id").alias("user_id")))
    order = F.col("name") == "purchase"
    lines = rows.select(
        F.coalesce(_given(F.col("transaction_id")), "event_id").alias("order_id"), "name", "at",
        "user_id", _item_total("item_revenue_in_usd").alias("revenue"),
        F.when(~order, _item_total("item_refund_in_usd")).alias("refund"))
    earliest = F.when(order, F.struct("at", -F.col("revenue"), F.col("user_id").isNull(), "user_id"))
    ledger = lines.groupBy("order_id").agg(
        F.count_if(order).alias("submissions"),
        F.min_by(F.struct("at", "user_id", "revenue"), earliest).alias("first"),
        F.sum("refund").alias("refund"))
    gross = round_money(F.coalesce("first.revenue", F.lit(0)))
    refunded = round_money(F.coalesce("refund", F.lit(0)))
    return ledger.select("order_id", micros_to_timestamp("first.at").alias("ordered_at"),
                         F.col("first.user_id").alias("user_id"), "submissions",
                         gross.alias("gross_revenue"), refunded.alias("refunded"),
                         (gross - refunded).cast("decimal(18,3)").alias("net_revenue"))


def items_bought_together(purchase_items: DataFrame, item_dim: DataFrame) -> DataFrame:
    """Every pair of items that share a purchase, with support, confidence and lift.

    A basket is the set of items of one purchase event; quantities and repeated rows
    don't matter, and NULL, blank and ``(not set)`` ids are no items. ``item_a`` is the
    smaller id. The baskets' lines are stored once, as pairs and totals both read them.
    """
    lines = Scratch(purchase_items.sparkSession, "baskets").store(
        purchase_items.select("event_id", _given(F.col("item_id")).alias("item"))
        .filter(F.col("item").isNotNull()).distinct())
    baskets = F.lit(lines.select("event_id").distinct().count())
    totals = lines.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    about = totals.join(item_dim.select(F.col("item_id").alias("item"), "item_name"), "item", "left")
    item = lambda side: about.select(
        F.col("item").alias(f"item_{side}"), F.col("item_name").alias(f"item_name_{side}"),
        F.col("baskets").alias(f"baskets_{side}"))
    both = F.col("baskets_both")
    return (lines.withColumnRenamed("item", "item_a")
            .join(lines.withColumnRenamed("item", "item_b"), "event_id")
            .filter(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets_both"))
            .join(item("a"), "item_a").join(item("b"), "item_b")
            .select("item_a", "item_b", "item_name_a", "item_name_b", "baskets_both", "baskets_a",
                    "baskets_b", safe_divide(both, baskets).alias("support"),
                    safe_divide(both, "baskets_a").alias("confidence_a_to_b"),
                    safe_divide(both, "baskets_b").alias("confidence_b_to_a"),
                    safe_divide(both * baskets, F.col("baskets_a") * F.col("baskets_b"))
                    .alias("lift")))
