"""Column-level helpers shared by every operator."""

from clickmart.functions.columns import (
    DIRECT_MEDIUMS,
    INVALID_TOUCH_MEDIUMS,
    INVALID_TOUCH_SOURCES,
    calendar_months_between,
    event_id,
    hours_crossed,
    is_valid_touch,
    latest_value,
    micros_to_timestamp,
    money,
    money_per,
    normalize_channel,
    ntz_literal,
    param_from_array,
    param_from_map,
    round_money,
    safe_divide,
    seconds_crossed,
    shard_to_date,
    timestamp_to_micros,
)

__all__ = [
    "DIRECT_MEDIUMS",
    "INVALID_TOUCH_MEDIUMS",
    "INVALID_TOUCH_SOURCES",
    "calendar_months_between",
    "event_id",
    "hours_crossed",
    "is_valid_touch",
    "latest_value",
    "micros_to_timestamp",
    "money",
    "money_per",
    "normalize_channel",
    "ntz_literal",
    "param_from_array",
    "param_from_map",
    "round_money",
    "safe_divide",
    "seconds_crossed",
    "shard_to_date",
    "timestamp_to_micros",
]
