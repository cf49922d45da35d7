"""Data-quality checks. A check returns its violating rows; none is a pass.

Checks are lazy DataFrames; :func:`run_checks` runs a suite of them, a few at a
time, so the driver never holds the plans of all. Pairwise checks prune
with per-group bounds before joining, so they never compare all pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from clickmart.functions import event_id, micros_to_timestamp
from clickmart.functions.reports import in_turn


class GateError(RuntimeError):
    """Raised when a gate that must report zero violations does not."""


def assert_no_rows(df: DataFrame, name: str, show: int = 5) -> None:
    """Raise naming the check if ``df`` has rows, after showing up to ``show``."""
    sample = df.limit(show).collect()
    if sample:
        lines = "\n".join(str(r.asDict()) for r in sample)
        raise GateError(f"gate {name} failed; first violating rows:\n{lines}")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str], skip_nulls: bool = True) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    src = df
    if skip_nulls:
        for c in cols:
            src = src.filter(F.col(c).isNotNull())
    return (src.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_grain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated values of a declared grain; NULLs group together."""
    return check_unique(df, cols, skip_nulls=False)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str,
                       skip_nulls: bool = True) -> DataFrame:
    """Child rows whose key matches no parent row."""
    c = child.filter(F.col(col).isNotNull()) if skip_nulls else child
    p = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()) \
        .distinct()
    return c.join(p, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` lies outside ``values``; NULL passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_expression(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where ``rule`` is false; NULL passes."""
    return df.filter(~F.coalesce(rule, F.lit(True)))


def check_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is empty after trimming spaces; NULL passes."""
    return df.filter(F.trim(F.col(col)) == F.lit(""))


def check_event_id_unique(raw: DataFrame) -> DataFrame:
    """Derived event ids on several rows: occurrences and distinct source rows.

    ``variants`` 1 means pure repeats; more means different events collide.
    Rows are compared through a SHA-256 digest of their full JSON rendering,
    so the shuffle carries 32 bytes per row instead of the nested row.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns]),
                              {"ignoreNullFields": "false"}), 256)
    return (raw.select(event_id().alias("event_id"), digest.alias("row"))
            .groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("row").alias("variants"))
            .filter(F.col("occurrences") > 1))


def check_purchase_grain(conversions: DataFrame) -> DataFrame:
    """Repeated (purchase, browser, session) rows among conversions."""
    return check_grain(conversions, ["purchase_id", "user_id", "ga_session_id"])


def check_touchpoint_grain(touchpoints: DataFrame) -> DataFrame:
    """Repeated (purchase, touch time, source, medium) touchpoints."""
    return check_grain(touchpoints, ["purchase_id", "touchpoint_timestamp", "touchpoint_source",
                                     "touchpoint_medium"])


def check_purchase_event_links(conversions: DataFrame, orders: DataFrame,
                               events: DataFrame) -> DataFrame:
    """Conversion and order rows whose event id is missing from the events."""
    e = events.select("event_id")
    c = check_relationship(conversions, "purchase_id", e, "event_id") \
        .select(F.lit("conversion_events").alias("model"), F.col("purchase_id").alias("id"))
    o = check_relationship(orders, "event_id", e, "event_id") \
        .select(F.lit("user_orders").alias("model"), F.col("event_id").alias("id"))
    return c.unionByName(o)


def check_session_user_links(sessions: DataFrame, acquisition: DataFrame,
                             users: DataFrame) -> DataFrame:
    """Session and acquisition rows whose browser is missing from the users."""
    s = check_relationship(sessions, "user_id", users, "user_id") \
        .select(F.lit("user_sessions").alias("model"), "user_id")
    a = check_relationship(acquisition, "user_id", users, "user_id") \
        .select(F.lit("acquisition_touchpoints").alias("model"), "user_id")
    return s.unionByName(a)


DEVICE_CATEGORIES = ("desktop", "mobile", "tablet")


def check_device_values(sessions: DataFrame) -> DataFrame:
    """Sessions whose device is not desktop, mobile or tablet; NULL passes."""
    return check_accepted_values(sessions, "device_category", DEVICE_CATEGORIES) \
        .select("user_id", "ga_session_id", "device_category")


def _rule_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], id_col: str) -> DataFrame:
    out = None
    for name, bad in rules:
        part = df.filter(F.coalesce(bad, F.lit(False))).select(
            F.lit(name).alias("rule"), F.col(id_col).alias("id"))
        out = part if out is None else out.unionByName(part)
    return out


def check_order_rules(orders: DataFrame, conversions: DataFrame) -> DataFrame:
    """Orders and purchases breaking the value rules, one row per broken rule."""
    o = _rule_rows(orders, [
        ("revenue_negative", F.col("revenue") < 0),
        ("units_below_one", F.col("total_items") < 1),
        ("products_exceed_units", F.col("distinct_products") > F.col("total_items"))], "event_id")
    c = _rule_rows(conversions, [
        ("purchase_revenue_negative", F.col("purchase_revenue") < 0),
        ("item_count_negative", F.col("distinct_item_count") < 0)], "purchase_id")
    return o.unionByName(c)


FUNNEL_STEPS = ("sessions_with_view_item", "sessions_with_add_to_cart",
                "sessions_with_begin_checkout", "sessions_with_add_shipping",
                "sessions_with_add_payment", "sessions_with_purchase")


def check_funnel_monotonic(funnel: DataFrame) -> DataFrame:
    """Funnel rows whose counts rise along the steps, or with no item views."""
    chain = F.lit(True)
    for a, b in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:]):
        chain = chain & (F.col(a) >= F.col(b))
    chain = chain & (F.col(FUNNEL_STEPS[-1]) >= 0)
    bad_chain = funnel.filter(~F.coalesce(chain, F.lit(True))).select(
        F.lit("funnel_logic_valid").alias("rule"), "source", "medium")
    no_views = funnel.filter(~F.coalesce(F.col(FUNNEL_STEPS[0]) > 0, F.lit(True))).select(
        F.lit("has_data").alias("rule"), "source", "medium")
    return bad_chain.unionByName(no_views)


RATE_COLUMNS = ("browse_to_buy_overall", "browse_to_buy_new", "browse_to_buy_returning",
                "rate_cart_to_checkout", "rate_checkout_to_shipping", "rate_shipping_to_payment",
                "dropoff_rate_at_shipping")


def check_rate_bounds(kpis: DataFrame) -> DataFrame:
    """Rates that are neither NULL nor within [0, 1], one row per rate."""
    pairs = ", ".join(f"'{c}', {c}" for c in RATE_COLUMNS)
    long = kpis.selectExpr(f"stack({len(RATE_COLUMNS)}, {pairs}) AS (rate, value)")
    return long.filter(F.col("value").isNotNull() & ((F.col("value") < 0) | (F.col("value") > 1)))


def check_min_distinct(df: DataFrame, col: str, n: int = 5,
                       out: str = "segment_count") -> DataFrame:
    """One row with the distinct count of ``col`` if it is below ``n``."""
    return df.agg(F.count_distinct(col).alias(out)).filter(F.col(out) < n)


def check_bucket_order(df: DataFrame, group: str, bucket: str, value: str, key: str,
                       top: int = 1, bottom: int = 4) -> DataFrame:
    """Pairs where a bottom-bucket row outspends a top-bucket row of its group.

    Per group, only top rows below the bottom bucket's maximum and bottom
    rows above the top bucket's minimum can offend; just those are joined.
    """
    g = df.filter(F.col(group).isNotNull())
    bounds = g.groupBy(group).agg(
        F.min(F.when(F.col(bucket) == top, F.col(value))).alias("_top_min"),
        F.max(F.when(F.col(bucket) == bottom, F.col(value))).alias("_bottom_max"))
    g = g.join(bounds, group)
    a = g.filter((F.col(bucket) == top) & (F.col(value) < F.col("_bottom_max"))) \
        .select(F.col(group).alias("_g"), F.col(key).alias("q1_user_id"), F.col(value).alias("_a"))
    b = g.filter((F.col(bucket) == bottom) & (F.col(value) > F.col("_top_min"))) \
        .select(F.col(group).alias(group), F.col(key).alias("q4_user_id"), F.col(value).alias("_b"))
    return (b.join(a, (F.col(group) == F.col("_g")) & (F.col("_b") > F.col("_a")))
            .select("q4_user_id", "q1_user_id", F.col(group).alias("dominant_device")))


def check_source_freshness(raw: DataFrame, now: dt.datetime, warn_hours: float = 12,
                           error_hours: float = 24) -> DataFrame:
    """Latest raw event time, hours stale at ``now``, and pass/warn/error."""
    latest = raw.agg(micros_to_timestamp(F.max("event_timestamp")).alias("latest_event_timestamp"))
    now_lit = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    hours = (F.timestamp_diff("MICROSECOND", F.col("latest_event_timestamp"), now_lit)
             / F.lit(3_600_000_000.0))
    return latest.select(
        "latest_event_timestamp", hours.alias("hours_stale"),
        F.when(hours.isNull() | (hours > error_hours), F.lit("error"))
        .when(hours > warn_hours, F.lit("warn")).otherwise(F.lit("pass")).alias("status"))


def _drift(actual: DataType, expected: DataType, path: str, rows: list[tuple]) -> None:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        a = {f.name: f.dataType for f in actual.fields}
        e = {f.name: f.dataType for f in expected.fields}
        for name in list(e) + [n for n in a if n not in e]:
            p = f"{path}.{name}" if path else name
            if name not in e:
                rows.append((p, "added", None, a[name].simpleString()))
            elif name not in a:
                rows.append((p, "missing", e[name].simpleString(), None))
            else:
                _drift(a[name], e[name], p, rows)
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        _drift(actual.elementType, expected.elementType, path, rows)
    elif isinstance(actual, MapType) and isinstance(expected, MapType):
        if actual.keyType.simpleString() != expected.keyType.simpleString():
            rows.append((path, "retyped", expected.simpleString(), actual.simpleString()))
        else:
            _drift(actual.valueType, expected.valueType, path, rows)
    elif actual.simpleString() != expected.simpleString():
        rows.append((path, "retyped", expected.simpleString(), actual.simpleString()))


def schema_drift(actual: StructType, expected: StructType) -> list[tuple]:
    """Added, missing and retyped field paths between two schemas.

    Paths are dotted; list elements are addressed through the list's name.
    Containers of the same kind are compared through their children, so a
    change inside a struct or list is reported at its deepest path only.
    Names compare case-sensitively.
    """
    rows: list[tuple] = []
    _drift(actual, expected, "", rows)
    return rows


def check_schema_drift(spark: SparkSession, df: DataFrame, expected: StructType) -> DataFrame:
    """Schema differences of ``df`` against ``expected`` as a DataFrame."""
    return spark.createDataFrame(
        schema_drift(df.schema, expected),
        "field string, change string, expected_type string, actual_type string")


@dataclass(frozen=True)
class MartContract:
    """Declared shape of a published mart."""

    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = field(default_factory=tuple)


def enforce_contract(df: DataFrame, contract: MartContract) -> DataFrame:
    """Violations of ``contract`` by ``df``: shape first, then data.

    Missing, extra, retyped and misplaced columns are found from the schema alone; NULL
    and duplicate counts run as one aggregation per unique column set.
    """
    spark = df.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = dict(contract.columns)
    shape = []
    for name, typ in contract.columns:
        if name not in actual:
            shape.append(("missing_column", name, f"expected {typ}, found NULL"))
        elif actual[name] != typ:
            shape.append(("type_mismatch", name, f"expected {typ}, found {actual[name]}"))
    for name in actual:
        if name not in expected:
            shape.append(("extra_column", name, f"expected NULL, found {actual[name]}"))
    if not shape:
        shape = [("column_order", name, f"expected {name}, found {found}")
                 for (name, _), found in zip(contract.columns, df.columns) if name != found]
    report = spark.createDataFrame(shape, "kind string, column_name string, detail string")
    present = [c for c in contract.not_null if c in actual]
    if present:
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in present)
        long = nulls.selectExpr(f"stack({len(present)}, {pairs}) AS (column_name, n)")
        report = report.unionByName(
            long.filter(F.col("n") > 0).select(F.lit("null_value").alias("kind"), "column_name",
                                               F.col("n").cast("string").alias("detail")))
    for cols in contract.unique:
        if all(c in actual for c in cols):
            dups = check_unique(df, list(cols)).agg(F.count(F.lit(1)).alias("n"))
            report = report.unionByName(
                dups.filter(F.col("n") > 0).select(
                    F.lit("duplicate_value").alias("kind"), F.lit(",".join(cols)).alias("column_name"),
                    F.col("n").cast("string").alias("detail")))
    return report


def run_checks(checks: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Run named checks, a few at a time: one row per check with its outcome.

    Each entry is (check name, table, severity 'error' or 'warn', violating
    rows). Status is 'pass' without violations, else the severity.
    """
    parts = []
    for name, table, severity, rows in checks:
        parts.append(rows.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check"), F.lit(table).alias("table"),
            F.lit(severity).alias("severity"), "violations"))
    return in_turn(parts).withColumn("status", F.when(F.col("violations") == 0, F.lit("pass"))
                                     .otherwise(F.col("severity")))


# Default contract of the published RFM scoring mart.
RFM_SCORING_CONTRACT = MartContract(
    columns=(("as_of_date", "date"), ("user_id", "string"), ("recency", "int"),
             ("frequency", "int"), ("monetary", "decimal(18,3)"), ("r_score", "int"),
             ("f_score", "int"), ("m_score", "int"), ("rfm_segment", "string")),
    not_null=("as_of_date", "user_id", "recency", "frequency", "monetary", "r_score", "f_score",
              "m_score", "rfm_segment"),
    unique=(("user_id",),),
)


# Reference SQL (DuckDB dialect) over the raw ``shop_events`` table.

def _sql():
    from clickmart.functions.sqltext import with_views
    from clickmart.operators import entities, funnels, segments, star
    from clickmart.operators.star import EVENT_ID_SQL
    out = {}
    out["check_event_id_unique"] = f"""
SELECT event_id, count(*) AS occurrences, count(DISTINCT r) AS variants
FROM (SELECT {EVENT_ID_SQL} AS event_id,
             (event_date, event_timestamp, event_name, event_params, event_value_in_usd, user_id,
              user_pseudo_id, user_first_touch_timestamp, device, geo, traffic_source, platform,
              ecommerce, items) AS r
      FROM shop_events) x
GROUP BY event_id HAVING count(*) > 1"""
    out["check_purchase_grain"] = with_views("""
SELECT purchase_id, user_id, ga_session_id, count(*) AS occurrences FROM c
GROUP BY ALL HAVING count(*) > 1""", c=entities.CONVERSION_EVENTS_VIEW)
    out["check_touchpoint_grain"] = with_views("""
SELECT purchase_id, touchpoint_timestamp, touchpoint_source, touchpoint_medium,
       count(*) AS occurrences FROM p
GROUP BY ALL HAVING count(*) > 1""", p=entities.PURCHASE_TOUCHPOINTS_SQL)
    out["check_purchase_event_links"] = with_views("""
SELECT 'conversion_events' AS model, purchase_id AS id FROM c
WHERE purchase_id IS NOT NULL AND purchase_id NOT IN (SELECT event_id FROM fe WHERE event_id IS NOT NULL)
UNION ALL
SELECT 'user_orders' AS model, event_id AS id FROM o
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM fe WHERE event_id IS NOT NULL)""",
        fe=star.FLATTEN_EVENTS_SQL, c=entities.CONVERSION_EVENTS_VIEW, o=entities.USER_ORDERS_VIEW)
    out["check_session_user_links"] = with_views("""
SELECT 'user_sessions' AS model, user_id FROM s
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'acquisition_touchpoints' AS model, user_id FROM a
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)""",
        s=entities.USER_SESSIONS_SQL, a=entities.ACQUISITION_TOUCHPOINTS_SQL, u=star.BUILD_USERS_SQL)
    out["check_device_values"] = with_views("""
SELECT user_id, ga_session_id, device_category FROM s
WHERE device_category IS NOT NULL AND device_category NOT IN ('desktop', 'mobile', 'tablet')""",
        s=entities.USER_SESSIONS_SQL)
    out["check_order_rules"] = with_views("""
SELECT 'revenue_negative' AS rule, event_id AS id FROM o WHERE revenue < 0
UNION ALL SELECT 'units_below_one', event_id FROM o WHERE total_items < 1
UNION ALL SELECT 'products_exceed_units', event_id FROM o WHERE distinct_products > total_items
UNION ALL SELECT 'purchase_revenue_negative', purchase_id FROM c WHERE purchase_revenue < 0
UNION ALL SELECT 'item_count_negative', purchase_id FROM c WHERE distinct_item_count < 0""",
        o=entities.USER_ORDERS_VIEW, c=entities.CONVERSION_EVENTS_VIEW)
    out["check_funnel_monotonic"] = with_views("""
SELECT 'funnel_logic_valid' AS rule, source, medium FROM f
WHERE NOT (sessions_with_view_item >= sessions_with_add_to_cart
       AND sessions_with_add_to_cart >= sessions_with_begin_checkout
       AND sessions_with_begin_checkout >= sessions_with_add_shipping
       AND sessions_with_add_shipping >= sessions_with_add_payment
       AND sessions_with_add_payment >= sessions_with_purchase
       AND sessions_with_purchase >= 0)
UNION ALL
SELECT 'has_data', source, medium FROM f WHERE NOT (sessions_with_view_item > 0)""",
        f=funnels.CONVERSION_FUNNEL_SQL)
    out["check_rate_bounds"] = with_views(f"""
SELECT rate, value FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS rate, {c} AS value FROM k" for c in RATE_COLUMNS)}
) x WHERE value IS NOT NULL AND (value < 0 OR value > 1)""", k=funnels.FUNNEL_KPIS_SQL)
    out["check_rfm_segment_diversity"] = with_views("""
SELECT count(DISTINCT rfm_segment) AS segment_count FROM r HAVING count(DISTINCT rfm_segment) < 5""",
        r=segments.RFM_SCORING_SQL)
    out["check_device_quartile_order"] = with_views("""
SELECT b.user_id AS q4_user_id, a.user_id AS q1_user_id, a.dominant_device
FROM d a JOIN d b ON a.dominant_device = b.dominant_device
WHERE a.spend_quartile = 1 AND b.spend_quartile = 4 AND b.total_revenue > a.total_revenue""",
        d=segments.USER_DEVICE_SEGMENTS_VIEW)
    out["check_source_freshness"] = """
SELECT make_timestamp(max(event_timestamp)) AS latest_event_timestamp,
       (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - max(event_timestamp)) / 3600000000.0 AS hours_stale,
       CASE WHEN max(event_timestamp) IS NULL
              OR (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - max(event_timestamp)) / 3600000000.0 > 24
            THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - max(event_timestamp)) / 3600000000.0 > 12
            THEN 'warn' ELSE 'pass' END AS status
FROM shop_events"""
    return out


CHECK_SQL = _sql()


def redelivery_diff(current: DataFrame, redelivered: DataFrame) -> DataFrame:
    """What each re-delivered shard changes against the stored delivery.

    Per shard date of ``redelivered``: rows before and after, and the rows
    dropped and added when both are compared as multisets of whole rows
    (through a SHA-256 digest of each row's JSON rendering), plus how many
    rows of each version carry a ``(not set)`` traffic source.
    """
    def digests(df: DataFrame, side: str) -> DataFrame:
        body = F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS]), {"ignoreNullFields": "false"})
        return df.select("event_date", F.sha2(body, 256).alias("row"),
                         (F.col("traffic_source.source") == F.lit("(not set)")).alias("unset"),
                         F.lit(side).alias("side"))
    shards = redelivered.select("event_date").distinct()
    before = digests(current.join(shards, "event_date", "left_semi"), "before")
    after = digests(redelivered, "after")
    per_row = (before.unionByName(after).groupBy("event_date", "row")
               .agg(F.count_if(F.col("side") == "before").alias("b"),
                    F.count_if(F.col("side") == "after").alias("a"),
                    F.count_if((F.col("side") == "before") & F.col("unset")).alias("ub"),
                    F.count_if((F.col("side") == "after") & F.col("unset")).alias("ua")))
    return (per_row.groupBy("event_date")
            .agg(F.sum("b").cast("bigint").alias("rows_before"),
                 F.sum("a").cast("bigint").alias("rows_after"),
                 F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).cast("bigint")
                 .alias("rows_dropped"),
                 F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint")
                 .alias("rows_added"),
                 F.sum("ub").cast("bigint").alias("unset_channel_rows_before"),
                 F.sum("ua").cast("bigint").alias("unset_channel_rows_after")))


RAW_COLUMNS = ("event_date", "event_timestamp", "event_name", "event_params", "event_value_in_usd",
               "user_id", "user_pseudo_id", "user_first_touch_timestamp", "device", "geo",
               "traffic_source", "platform", "ecommerce", "items")

REDELIVERY_DIFF_SQL = f"""
WITH shards AS (SELECT DISTINCT event_date FROM event_redeliveries),
b AS (SELECT {", ".join(RAW_COLUMNS)}, count(*) AS n,
             count(*) FILTER (WHERE traffic_source.source = '(not set)') AS u
      FROM shop_events WHERE event_date IN (SELECT event_date FROM shards) GROUP BY ALL),
a AS (SELECT {", ".join(RAW_COLUMNS)}, count(*) AS n,
             count(*) FILTER (WHERE traffic_source.source = '(not set)') AS u
      FROM event_redeliveries GROUP BY ALL),
j AS (SELECT coalesce(b.event_date, a.event_date) AS event_date,
             coalesce(b.n, 0) AS nb, coalesce(a.n, 0) AS na, coalesce(b.u, 0) AS ub,
             coalesce(a.u, 0) AS ua
      FROM b FULL OUTER JOIN a ON {" AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in RAW_COLUMNS)})
SELECT event_date, CAST(sum(nb) AS BIGINT) AS rows_before, CAST(sum(na) AS BIGINT) AS rows_after,
       CAST(sum(greatest(nb - na, 0)) AS BIGINT) AS rows_dropped,
       CAST(sum(greatest(na - nb, 0)) AS BIGINT) AS rows_added,
       CAST(sum(ub) AS BIGINT) AS unset_channel_rows_before,
       CAST(sum(ua) AS BIGINT) AS unset_channel_rows_after
FROM j GROUP BY event_date"""
