"""Keeping stored sessions, purchases and last-touch credit up to date.

When daily shards are replaced, only browsers with events in one of them, in its old or
new version, can have other sessions, purchases or touches. Their rows are computed
again from all their events and take the place of the stored ones.

The stored tables note the version of the event store that they were built from. What a
refresh has to do follows from comparing that version with the current one, so it can
stop anywhere and be repeated, and several redeliveries are caught up with in one go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import attribution, entities, star
from clickmart.plans.data import ShopData
from clickmart.sources import landing
from clickmart.sources.scratch import Scratch
from clickmart.sources.versions import Versions

TABLES = ("user_sessions", "conversion_events", "last_touch_attribution")


def attribution_tables(raw: DataFrame, browsers: DataFrame | None = None) -> dict[str, DataFrame]:
    """Sessions, purchases and last-touch credit from stored raw events.

    ``browsers`` (column ``browser``, each once) names those to compute, by default all.
    Their events are picked from flat rows, as nested ones take many times the room when
    they are shuffled; only purchases, which are few, are picked with their items.
    """
    spark = raw.sparkSession
    scratch, events = Scratch(spark, "attribution"), star.flatten_events(raw)
    bought = raw.filter(F.lower("event_name") == F.lit("purchase"))
    if browsers is not None:
        # Spark would move a semi-join below the flattening, back to the nested rows.
        events = (events.join(browsers, events["user_id"].eqNullSafe(browsers["browser"]))
                  .drop(browsers["browser"]))
        bought = bought.join(
            browsers, bought["user_pseudo_id"].eqNullSafe(browsers["browser"]), "left_semi")
    sessions = scratch.store(entities.user_sessions(events))
    purchases = scratch.store(ShopData(spark, "", bought).conversions)
    touches = entities.purchase_touchpoints(purchases, sessions)
    return dict(zip(TABLES, (sessions, purchases,
                             attribution.last_touch_attribution(touches, purchases))))


def changed_browsers(spark: SparkSession, store: str, before: int, after: int) -> DataFrame:
    """Browsers (column ``browser``) with events in shards that differ between two versions."""
    old, new = (Versions(spark, store).describe(v)["parts"] for v in (before, after))
    folders = [parts[day] for day in {*old, *new} for parts in (old, new)
               if old.get(day) != new.get(day) and day in parts]
    return (landing.read_shard_folders(spark, store, folders)
            .selectExpr("user_pseudo_id AS browser").distinct())


def refresh_attribution(spark: SparkSession, store: str, target: str) -> Versions:
    """Bring the tables under ``target`` up to the current version of the shard store.

    The first call builds them whole. All three tables change together for readers. A
    target that is up to date stays as it is.
    """
    tables, now = Versions(spark, target), Versions(spark, store).current()
    built = tables.describe()["notes"].get("events")
    if built == now:
        return tables
    raw = landing.read_shard_store(spark, store, version=now)
    if built is None:
        fresh = attribution_tables(raw)
    else:
        scratch = Scratch(spark, "refresh")
        browsers = scratch.store(changed_browsers(spark, store, built, now))
        untouched = lambda df: df.join(
            browsers, df["user_id"].eqNullSafe(browsers["browser"]), "left_anti")
        fresh = {name: untouched(tables.read(name)).unionByName(df)
                 for name, df in attribution_tables(raw, browsers).items()}
    folder = tables.new_folder()
    for name, df in fresh.items():
        df.write.parquet(tables.folder(f"{folder}/{name}"))
    tables.publish({name: f"{folder}/{name}" for name in fresh}, {"events": now})
    return tables
