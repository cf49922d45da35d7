"""Lazy access to the star tables and silver entities of one data root.

``ShopData`` builds each derived table once per instance as a lazy
DataFrame. Nothing is computed until a caller runs an action, and repeated
sub-plans inside one query are reused by Spark's exchange reuse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import entities, star
from clickmart.sources.raw import read_ad_spend, read_shop_events, read_star, table_path


class ShopData:
    """Star tables and entities derived from ``<root>/shop_events.parquet``."""

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._raw = raw
        # Built from the raw export, purchase items are exploded from purchase
        # events only; over stored star tables they are all item rows.
        self._purchase_items_filtered = True

    @classmethod
    def from_star(cls, spark: SparkSession, star_root: str, raw_root: str) -> "ShopData":
        """Entities and marts over star tables already written under ``star_root``."""
        tables = read_star(spark, star_root)
        d = cls(spark, raw_root)
        d.__dict__.update(events=tables["events"], items=tables["event_items"],
                          users=tables["users"], item_dim=tables["items"])
        d.__dict__["purchase_items"] = d.__dict__["items"]
        d.__dict__["named_items"] = d.__dict__["items"]
        d._purchase_items_filtered = False
        return d

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else read_shop_events(self.spark, self.root)

    @cached_property
    def ad_spend(self) -> DataFrame:
        return read_ad_spend(self.spark, table_path(self.root, "ad_spend"))

    @cached_property
    def events(self) -> DataFrame:
        return star.flatten_events(self.raw)

    @cached_property
    def items(self) -> DataFrame:
        return star.explode_event_items(self.raw)

    @cached_property
    def named_items(self) -> DataFrame:
        """Item rows carrying their event's name."""
        return star.explode_event_items(self.raw, with_event_name=True)

    @cached_property
    def lines(self) -> DataFrame:
        """Events and their items in one table; needs the raw export."""
        return star.event_lines(self.raw)

    @cached_property
    def purchase_items(self) -> DataFrame:
        """Item rows of purchase events only; enough for order and revenue rollups."""
        return star.explode_event_items(
            self.raw.filter(F.lower(F.col("event_name")) == F.lit("purchase")))

    @cached_property
    def users(self) -> DataFrame:
        return star.build_users(self.raw)

    @cached_property
    def item_dim(self) -> DataFrame:
        return star.build_items(self.raw)

    @cached_property
    def sessions(self) -> DataFrame:
        return entities.user_sessions(self.events)

    @cached_property
    def rollup(self) -> DataFrame:
        if self._purchase_items_filtered:
            return entities.purchase_rollup_from_raw(self.raw)
        return entities.purchase_rollup(self.events, self.purchase_items)

    @cached_property
    def conversions(self) -> DataFrame:
        return entities.conversion_events(self.events, self.purchase_items, self.rollup)

    @cached_property
    def purchases(self) -> DataFrame:
        """Conversions with a row per purchase id; needs the raw export."""
        return entities.purchases_once(entities.purchase_rollup_from_raw(self.raw))

    @cached_property
    def orders(self) -> DataFrame:
        return entities.user_orders(self.events, self.purchase_items, self.rollup)

    @cached_property
    def acquisition(self) -> DataFrame:
        return entities.acquisition_touchpoints(self.sessions)

    @cached_property
    def touchpoints(self) -> DataFrame:
        return entities.purchase_touchpoints(self.conversions, self.sessions)
