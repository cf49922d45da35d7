"""Rebuild silver entities and gold marts in dependency order and publish.

The nested export is flattened once into a columnar star; silver entities
are written once under ``target/silver`` and read back, so every mart starts
from stored tables instead of recomputing sessions and orders from raw
events (and the lineage of each mart stays short). Gold marts are checked against
their contracts and published together under ``target/gold``: readers see all marts
of one build, and a mart that breaks its contract leaves the earlier build in force.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.reports import in_turn
from clickmart.operators import attribution, channels, entities, features, funnels, quality
from clickmart.operators import segments
from clickmart.operators.quality import GateError
from clickmart.plans.bronze import star_tables
from clickmart.plans.contracts import MART_CONTRACTS
from clickmart.sources.raw import read_large, read_star
from clickmart.sources.versions import Versions

SILVER = ("user_sessions", "conversion_events", "user_orders", "acquisition_touchpoints",
          "purchase_touchpoints")
GOLD = ("conversion_funnel", "funnel_kpis", "first_touch_attribution", "last_touch_attribution",
        "first_touch_ltv", "campaign_performance", "acquisition_device_cohorts",
        "user_device_segments", "rfm", "rfm_scoring", "engagement_intensity", "item_interactions")


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return read_large(df.sparkSession, path)


def _refuse(name: str, violations: list) -> None:
    if violations:
        raise GateError(f"mart {name} breaks its contract: "
                        + "; ".join(f"{v.kind} {v.column_name} {v.detail}" for v in violations))


def store_checked(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write a mart to the new folder ``path`` if it keeps its contract.

    Column names and types are checked on the plan before anything runs; NULL and
    uniqueness rules on the stored rows, so the mart is computed once. A mart that
    breaks a rule raises an error.
    """
    contract = MART_CONTRACTS[name]
    shape = quality.MartContract(columns=contract.columns)
    _refuse(name, quality.enforce_contract(df, shape).collect())
    stored = _store(df, path)
    _refuse(name, quality.enforce_contract(stored, contract).collect())
    return stored


def publish_mart(df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace the published mart ``name`` under ``root``, if the new one keeps its contract.

    Readers (:meth:`Versions.read`) see the old table until the new one is complete.
    """
    versions = Versions(df.sparkSession, root)
    folder = versions.new_folder()
    stored = store_checked(df, name, versions.folder(folder))
    versions.publish(versions.describe()["parts"] | {name: folder})
    return stored


def build_tables(spark: SparkSession, raw: DataFrame, target: str,
                 star_root: str | None = None, parallelism: int = 4) -> dict[str, DataFrame]:
    """Build, store and publish star, silver and gold; return the stored tables.

    The flat star is written once under ``target/star`` (or read from
    ``star_root`` when a gated bronze build already wrote it), so the nested
    export is flattened a single time and every mart reads columnar tables.
    Silver entities are stored under ``target/silver``. Each gold mart is stored and
    checked against its contract; once all have passed, ``target/gold`` publishes them
    together as its next version. The returned DataFrames read the stored tables.
    """
    t = target.rstrip("/")
    if star_root is None:
        star_root = f"{t}/star"
        for name, df in star_tables(raw).items():
            df.write.mode("overwrite").parquet(f"{star_root}/{name}")
    tables = read_star(spark, star_root)
    events, users = tables["events"], tables["users"]
    items, item_dim = tables["event_items"], tables["items"]
    out: dict[str, DataFrame] = dict(tables)

    def silver(name: str, df: DataFrame) -> DataFrame:
        out[name] = _store(df, f"{t}/silver/{name}")
        return out[name]

    release = Versions(spark, f"{t}/gold")
    folder = release.new_folder()

    def gold(name: str, df: DataFrame) -> DataFrame:
        return store_checked(df, name, release.folder(f"{folder}/{name}"))

    def rfm_pair() -> dict[str, DataFrame]:
        rfm = gold("rfm", segments.rfm(o))
        return {"rfm": rfm, "rfm_scoring": gold("rfm_scoring", segments.rfm_scoring(rfm))}

    s = silver("user_sessions", entities.user_sessions(events))
    rollup = entities.purchase_rollup(events, items)
    c = silver("conversion_events", entities.conversion_events(events, items, rollup))
    o = silver("user_orders", entities.user_orders(events, items, rollup))
    a = silver("acquisition_touchpoints", entities.acquisition_touchpoints(s))
    p = silver("purchase_touchpoints", entities.purchase_touchpoints(c, s))

    # Independent marts are computed concurrently: each is its own Spark
    # job, and the scheduler interleaves their stages across the cluster.
    work = {
        "conversion_funnel": lambda: funnels.conversion_funnel(events),
        "funnel_kpis": lambda: funnels.funnel_kpis(events),
        "first_touch_attribution": lambda: attribution.first_touch_attribution(p, c),
        "last_touch_attribution": lambda: attribution.last_touch_attribution(p, c),
        "first_touch_ltv": lambda: channels.first_touch_ltv(a, c),
        "campaign_performance": lambda: channels.campaign_performance(s, c),
        "acquisition_device_cohorts": lambda: segments.acquisition_device_cohorts(s, o),
        "user_device_segments": lambda: segments.user_device_segments(o),
        "engagement_intensity": lambda: features.engagement_intensity(users, s, events),
        "item_interactions": lambda: features.item_interactions(users, events, items, item_dim),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(lambda n=name, f=f: gold(n, f())) for name, f in work.items()}
        pair = pool.submit(rfm_pair)
        for name, fut in futures.items():
            out[name] = fut.result()
        out.update(pair.result())
    release.publish(release.describe()["parts"] | {name: f"{folder}/{name}" for name in GOLD})
    return out


def build_marts(spark: SparkSession, raw: DataFrame, target: str,
                star_root: str | None = None) -> DataFrame:
    """Build every entity and mart; return (model, row_count) per model."""
    tables = build_tables(spark, raw, target, star_root)
    rows = [(name, tables[name].count()) for name in SILVER + GOLD]
    return spark.createDataFrame(rows, "model string, row_count bigint")


def publish_release(spark: SparkSession, raw: DataFrame, target: str) -> int:
    """Build all marts from ``raw`` and publish them together; the release's number."""
    build_tables(spark, raw, target)
    return Versions(spark, f"{target}/gold").current()


def show_release(spark: SparkSession, target: str, release: int) -> None:
    """Let readers see a stored release, without building it again."""
    releases = Versions(spark, f"{target}/gold")
    if releases.current() != release:
        releases.show(release)


def rounded_rows(df: DataFrame) -> DataFrame:
    """``df`` with floating-point columns rounded to six places, for comparing rows."""
    return df.select(*[F.round(F.col(c).cast("double"), 6).alias(c) if t in ("float", "double")
                       else F.col(c) for c, t in df.dtypes])


def compare_releases(spark: SparkSession, target: str) -> DataFrame:
    """Per release and mart: its rows, and those added and removed since the release before.

    Rows are compared as multisets: each different row is counted in both releases in one
    aggregation of each mart.
    """
    releases = Versions(spark, f"{target}/gold")
    current, before, changes = releases.current(), {}, []
    for release in releases.numbers():
        tables = releases.read_all(release)
        for name in GOLD:
            rows = rounded_rows(tables[name])
            both = rows.withColumn("_new", F.lit(1))
            if name in before:
                both = both.unionByName(before[name].withColumn("_new", F.lit(-1)))
            change = (both.groupBy(*rows.columns)
                      .agg(F.sum("_new").alias("change"), F.count_if(F.col("_new") > 0).alias("n"))
                      .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                           F.coalesce(F.sum(F.greatest("change", F.lit(0))), F.lit(0)).alias("rows_added"),
                           F.coalesce(-F.sum(F.least("change", F.lit(0))), F.lit(0)).alias("rows_removed")))
            changes.append(change.select(
                F.lit(release).alias("release"), F.lit(name).alias("model"), "*",
                F.lit(release == current).alias("is_current")))
            before[name] = rows
    return in_turn(changes)
