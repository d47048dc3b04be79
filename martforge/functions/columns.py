"""Column expressions shared by the models.

Every function returns a built-in Spark ``Column``; nothing here runs Python per
row, so whole-stage code generation covers all of it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Java regex, Unicode mode: any white space (tabs, line breaks, no-break spaces)
# at either end of the text.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# Stand-in hashed for a NULL natural key, so the key column is never NULL.
NULL_KEY_TOKEN = "_surrogate_key_null_"

# Accepted text forms of a timestamp: a full date and time, or a date alone
# meaning midnight. Both are read in the session time zone, which jobs pin to UTC.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnOrName, case: str) -> Column:
    """Strip white space at both ends, change case, and turn an empty result into NULL.

    ``case`` is ``"lower"`` or ``"upper"``. Inner spaces, accents and the Unicode
    normal form are kept as they are.
    """
    stripped = F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")
    if case == "lower":
        cased = F.lower(stripped)
    elif case == "upper":
        cased = F.upper(stripped)
    else:
        raise ValueError(f"case must be 'lower' or 'upper', not {case!r}")
    return F.nullif(cased, F.lit(""))


def safe_timestamp(c: ColumnOrName) -> Column:
    """Parse text as a timestamp; anything that is not a real date and time is NULL.

    Unlike a plain cast this never raises, and it rejects partial forms such as a
    bare year or a time of day without a date.
    """
    text = _col(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])


def timestamp_to_date(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC in every job)."""
    return F.to_date(_col(c))


def date_key(c: ColumnOrName) -> Column:
    """A date as a ``yyyymmdd`` number; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def key_to_date(c: ColumnOrName) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(c).cast("long")
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100).cast("long") % 100).cast("int"), (k % 100).cast("int")
    )


def shift_date_key(c: ColumnOrName, days: int) -> Column:
    """Move a ``yyyymmdd`` key by whole days with calendar arithmetic."""
    return date_key(F.date_add(key_to_date(c), days))


def shift_date_key_value(key: int, days: int) -> int:
    """Driver-side twin of :func:`shift_date_key` for a single scalar key."""
    d = date(key // 10000, (key // 100) % 100, key % 100)
    shifted = date.fromordinal(d.toordinal() + days)
    return shifted.year * 10000 + shifted.month * 100 + shifted.day


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Deterministic hashed key: lower-case hex MD5 of the values joined by ``-``.

    NULL inputs are replaced by a fixed token first, so the key is never NULL and
    equal natural keys hash to equal keys in every model.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(parts[0] if len(parts) == 1 else F.concat_ws("-", *parts))


def date_spine(start: str, end: str) -> Column:
    """Every date from ``start`` to ``end``, both included, as an exploded column."""
    return F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))


def sunday_week_of_year(c: ColumnOrName) -> Column:
    """Week number 0..53 with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def week_start_sunday(c: ColumnOrName) -> Column:
    """The Sunday on or before the date."""
    d = _col(c)
    return F.date_sub(d, F.dayofweek(d) - 1)


def calendar_parts(c: ColumnOrName) -> list[Column]:
    """Year, quarter, month, day, day of week (1 is Sunday) and the weekend flag, as long numbers."""
    d = _col(c)
    return [
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]


def calendar_names(c: ColumnOrName) -> list[Column]:
    """Full English month and weekday names."""
    d = _col(c)
    return [F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "EEEE").alias("day_name")]


def period_starts(c: ColumnOrName) -> list[Column]:
    """First day of the date's month, Sunday-based week, quarter and year."""
    d = _col(c)
    return [
        F.trunc(d, "month").alias("month_start_date"),
        week_start_sunday(d).alias("week_start_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.trunc(d, "year").alias("year_start_date"),
    ]


def delivery_flags(delivered: ColumnOrName, estimated: ColumnOrName) -> tuple[Column, Column]:
    """Delivered flag (a delivery date exists) and the three-valued on-time flag.

    On time means delivered on or before the estimate, compared as dates; it is
    NULL when either date is missing.
    """
    d, e = _col(delivered), _col(estimated)
    return d.isNotNull(), d <= e


def day_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed difference in days, NULL when either side is NULL."""
    return F.datediff(_col(end), _col(start)).cast("long")


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when the divisor is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def zero_fill(c: ColumnOrName) -> Column:
    """Replace NULL with 0 (measures of a row that found no match in an outer join)."""
    return F.coalesce(_col(c), F.lit(0))


def year_month_of_key(c: ColumnOrName) -> Column:
    return (_col(c) / 100).cast("long")


def year_of_key(c: ColumnOrName) -> Column:
    return (_col(c) / 10000).cast("long")


def month_of_key(c: ColumnOrName) -> Column:
    return ((_col(c) % 10000) / 100).cast("long")
