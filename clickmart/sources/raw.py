"""The raw event export: its nested schema and readers.

The export delivers one nested row per tracked event, sharded by local date
(``event_date`` as ``yyyyMMdd`` text). Reading with the declared schema, not
an inferred one, keeps every job's types stable and lets Spark prune nested
columns down to the fields a query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


PARAM_VALUE = StructType([
    StructField("string_value", StringType()),
    StructField("int_value", LongType()),
    StructField("double_value", DoubleType()),
])

ITEM = StructType(
    _s("item_id", "item_name", "item_brand", "item_variant", "item_category",
       "item_category2", "item_category3", "item_category4", "item_category5")
    + [StructField("price_in_usd", DoubleType()),
       StructField("price", DoubleType()),
       StructField("quantity", LongType()),
       StructField("item_revenue_in_usd", DoubleType()),
       StructField("item_revenue", DoubleType()),
       StructField("item_refund_in_usd", DoubleType()),
       StructField("item_refund", DoubleType())]
    + _s("coupon", "affiliation", "location_id", "item_list_id", "item_list_name",
         "item_list_index", "promotion_id", "promotion_name", "creative_name",
         "creative_slot")
)

RAW_EVENT_SCHEMA = StructType([
    StructField("event_date", StringType()),
    StructField("event_timestamp", LongType()),
    StructField("event_name", StringType()),
    StructField("event_params", ArrayType(StructType([
        StructField("key", StringType()),
        StructField("value", PARAM_VALUE),
    ]))),
    StructField("event_value_in_usd", DoubleType()),
    StructField("user_id", StringType()),
    StructField("user_pseudo_id", StringType()),
    StructField("user_first_touch_timestamp", LongType()),
    StructField("device", StructType(
        _s("category", "operating_system", "mobile_brand_name", "language")
        + [StructField("web_info", StructType(_s("browser", "browser_version")))])),
    StructField("geo", StructType(_s("continent", "country", "region", "city"))),
    StructField("traffic_source", StructType(_s("name", "medium", "source"))),
    StructField("platform", StringType()),
    StructField("ecommerce", StructType([
        StructField("transaction_id", StringType()),
        StructField("shipping_value_in_usd", DoubleType()),
        StructField("tax_value_in_usd", DoubleType()),
    ])),
    StructField("items", ArrayType(ITEM)),
])

AD_SPEND_SCHEMA = StructType([
    StructField("spend_date", DateType()),
    StructField("source", StringType()),
    StructField("medium", StringType()),
    StructField("campaign", StringType()),
    StructField("impressions", LongType()),
    StructField("ad_clicks", LongType()),
    StructField("cost_usd", DecimalType(18, 3)),
])

# Nested columns of the raw export, rendered as JSON text where a flat
# representation of a raw row is needed.
NESTED_COLUMNS = ("event_params", "device", "geo", "traffic_source", "ecommerce", "items")


def read_events(spark: SparkSession, path: str | list[str], start: str | None = None,
                end: str | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read raw event shards, keeping those whose shard lies in [start, end].

    ``start`` and ``end`` are inclusive ``yyyyMMdd`` shard names compared as
    text; the event time never moves a row to another shard. The comparison
    is a plain column predicate, so it becomes a partition filter on a
    date-partitioned store and a pushed-down filter on Parquet.
    """
    reader = spark.read.format(fmt).schema(RAW_EVENT_SCHEMA)
    if options:
        reader = reader.options(**options)
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.load(paths)
    if start is not None:
        df = df.filter(F.col("event_date") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("event_date") <= F.lit(end))
    return df


def read_ad_spend(spark: SparkSession, path: str) -> DataFrame:
    """Daily advertising cost per campaign."""
    return spark.read.schema(AD_SPEND_SCHEMA).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_shop_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw shop event export stored under ``root``."""
    return read_events(spark, table_path(root, "shop_events"))


STAR_TABLE_NAMES = ("events", "event_items", "users", "items")


def read_large(spark: SparkSession, path: str) -> DataFrame:
    """A stored table that grows with the events; joins shuffle it.

    Spark takes a table's size from its files to decide whether to send the whole table
    through the driver to every executor. Repeated values shrink files far more than rows
    in memory, so a table of a few MB on disk can take hundreds there.
    """
    return spark.read.parquet(path).hint("merge")


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four star tables written under ``root/<name>`` (see the bronze build)."""
    root = root.rstrip("/")
    large = {name: read_large(spark, f"{root}/{name}") for name in STAR_TABLE_NAMES if name != "items"}
    return large | {"items": spark.read.parquet(f"{root}/items")}


def read_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several landed Parquet datasets read as one table."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(*paths)
