"""Column expressions for the event export's quirks.

All helpers return Spark ``Column`` objects built from built-in functions,
so they stay inside whole-stage code generation and push down where Spark
can push them. Times are handled zone-independently: epoch microseconds map
to zone-less UTC timestamps regardless of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel values that mark a session as direct traffic once normalised.
DIRECT_MEDIUMS = ("(not set)", "(none)", "direct")

# Placeholder channel values that make a marketing touch invalid for
# attribution (matched exactly, case-sensitively, before any normalising).
INVALID_TOUCH_SOURCES = ("(direct)", "<Other>", "(data deleted)")
INVALID_TOUCH_MEDIUMS = ("(none)", "(not set)", "<Other>", "(data deleted)")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_timestamp(c: str | Column) -> Column:
    """Epoch microseconds to a zone-less UTC timestamp (NULL stays NULL)."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(_EPOCH_NTZ))


def timestamp_to_micros(c: str | Column) -> Column:
    """Zone-less timestamp back to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c))


def shard_to_date(c: str | Column) -> Column:
    """Parse a ``yyyyMMdd`` shard name; malformed text raises under ANSI mode."""
    return F.to_date(_col(c), "yyyyMMdd")


def event_id(user: str | Column = "user_pseudo_id",
             ts: str | Column = "event_timestamp",
             name: str | Column = "event_name") -> Column:
    """Lower-case hex MD5 of browser id, epoch microseconds and event name.

    Parts are joined by ``_``; a NULL part is skipped together with its
    separator, so the id is never NULL.
    """
    return F.md5(F.concat_ws("_", _col(user), _col(ts).cast("string"), _col(name)))


def param_from_array(params: str | Column, key: str, slot: str) -> Column:
    """Typed value of the first ``key`` entry of a key/value parameter list.

    ``slot`` is ``string_value``, ``int_value`` or ``double_value``. A missing
    key, or a value stored in another slot, gives NULL. The lookup finds the
    key's position in the list's key array and reads that element, which
    compiles to generated code (a lambda ``filter`` would be interpreted row
    by row).
    """
    p = _col(params)
    position = F.array_position(p["key"], F.lit(key))
    return F.get(p, (position - 1).cast("int"))["value"][slot]


def param_from_map(params: str | Column, key: str, slot: str) -> Column:
    """Typed value of ``key`` from a key-to-value-struct map."""
    return F.try_element_at(_col(params), F.lit(key))[slot]


def normalize_channel(c: str | Column) -> Column:
    """Trim spaces, lower-case, and map blank or NULL to ``(not set)``."""
    return F.coalesce(F.nullif(F.lower(F.trim(_col(c))), F.lit("")), F.lit("(not set)"))


def is_valid_touch(source: str | Column = "touchpoint_source",
                   medium: str | Column = "touchpoint_medium") -> Column:
    """A marketing touch that may receive attribution credit."""
    s, m = _col(source), _col(medium)
    return (s.isNotNull() & m.isNotNull()
            & ~s.isin(*INVALID_TOUCH_SOURCES) & ~m.isin(*INVALID_TOUCH_MEDIUMS))


def money(c: str | Column) -> Column:
    """A USD amount as an exact decimal, so sums do not depend on row order.

    Amounts in the export carry at most cents; six places keep them exact.
    """
    return _col(c).cast("decimal(18,6)")


def round_money(c: str | Column) -> Column:
    """Round half up to three places as ``decimal(18,3)``."""
    return F.round(_col(c).cast("decimal(38,6)"), 3).cast("decimal(18,3)")


def money_per(total: str | Column, n: str | Column) -> Column:
    """``total`` over the count ``n``, rounded half up once to three places.

    Works on whole millionths, so no digit is rounded twice; a zero or NULL
    count gives NULL.
    """
    micros = (_col(total).cast("decimal(28,6)") * 1_000_000).cast("bigint")
    unit = F.nullif(_col(n).cast("bigint"), F.lit(0)) * 1000
    doubled = 2 * F.abs(micros) + unit
    thousandths = F.round((doubled - F.pmod(doubled, 2 * unit)) / (2 * unit)).cast("bigint")
    return ((F.signum(micros).cast("bigint") * thousandths).cast("decimal(18,0)")
            * F.lit(decimal.Decimal("0.001"))).cast("decimal(18,3)")


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """Double division giving NULL on a zero or NULL denominator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def _floor_div(c: Column, unit: int) -> Column:
    u = F.lit(unit).cast("bigint")
    return (c - F.pmod(c, u)).cast("bigint") / u


def _units_crossed(start: str | Column, end: str | Column, unit_micros: int) -> Column:
    s, e = timestamp_to_micros(_col(start)), timestamp_to_micros(_col(end))
    return (_floor_div(e, unit_micros) - _floor_div(s, unit_micros)).cast("bigint")


def hours_crossed(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (not elapsed hours)."""
    return _units_crossed(start, end, 3_600_000_000)


def seconds_crossed(start: str | Column, end: str | Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``."""
    return _units_crossed(start, end, 1_000_000)


def calendar_months_between(start: str | Column, end: str | Column) -> Column:
    """Calendar months from ``start``'s month to ``end``'s month."""
    s, e = _col(start), _col(end)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ``date``."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def latest_value(df, column: str):
    """The largest value of ``column`` as a Python scalar (one small job).

    Anchoring a trailing window on the data's latest value this way, rather
    than through a join to a one-row table, turns the window into a literal
    filter that Spark pushes down to the Parquet scan.
    """
    return df.agg(F.max(column).alias("m")).first()["m"]
