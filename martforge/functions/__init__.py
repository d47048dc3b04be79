"""Column expressions and value domains."""

from martforge.functions.columns import (
    NULL_KEY_TOKEN,
    calendar_names,
    calendar_parts,
    delivery_flags,
    period_starts,
    date_key,
    date_spine,
    day_diff,
    key_to_date,
    month_of_key,
    normalize_text,
    safe_ratio,
    safe_timestamp,
    shift_date_key,
    shift_date_key_value,
    sunday_week_of_year,
    surrogate_key,
    timestamp_to_date,
    week_start_sunday,
    year_month_of_key,
    year_of_key,
    zero_fill,
)
from martforge.functions.domains import CALENDAR_END, CALENDAR_START, ORDER_STATUSES, STATE_CODES

__all__ = [
    "CALENDAR_END", "CALENDAR_START", "NULL_KEY_TOKEN", "ORDER_STATUSES", "STATE_CODES",
    "calendar_names", "calendar_parts", "delivery_flags", "period_starts",
    "date_key", "date_spine", "day_diff", "key_to_date", "month_of_key", "normalize_text",
    "safe_ratio", "safe_timestamp", "shift_date_key", "shift_date_key_value",
    "sunday_week_of_year", "surrogate_key", "timestamp_to_date", "week_start_sunday",
    "year_month_of_key", "year_of_key", "zero_fill",
]
