"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Date parts are computed from epoch microseconds, which makes
them UTC parts whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Accepted order-time text: ISO-8601 date, 'T' or one space, time with an
# optional fraction, optional zone 'Z' or +hh:mm / -hh:mm.  '\z' is the very end
# of the text, so a trailing line break does not pass.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

# Short weekday names, Monday first, as date_format(ts, 'E') prints them.
WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Weekend days of the analysis: Friday, Saturday and Sunday.
WEEKEND_DAYS = ("Fri", "Sat", "Sun")

# Separator of range labels such as '0–99': an en dash (U+2013).
RANGE_DASH = "–"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column | int) -> Column:
    """Exact integer division rounding toward negative infinity."""
    b = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", a - F.pmod(a, b), b)


def parse_instant(text: Column | str) -> Column:
    """Read order-time text as an instant; text without a zone is UTC.

    Impossible dates, other shapes, empty text and null give null.
    """
    text = col_of(text)
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day (0-23) of an instant in UTC."""
    micros = F.unix_micros(col_of(ts))
    return F.call_function("div", F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_HOUR)).cast("int")


def weekday_index(ts: Column | str) -> Column:
    """0 for Monday up to 6 for Sunday, of the UTC date."""
    return F.weekday(utc_date(ts))


def weekday_name(ts: Column | str) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_index(ts) + 1)


def is_weekend(ts: Column | str, days: Iterable[str] = WEEKEND_DAYS) -> Column:
    """1 when the UTC date falls on one of ``days``, else 0; null times are weekdays."""
    idx = [WEEKDAY_NAMES.index(d) for d in days]
    return F.when(weekday_index(ts).isin(idx), F.lit(1)).otherwise(F.lit(0))


def value_bucket_start(amount: Column | str, width: int = 100) -> Column:
    """Start of the amount's band of ``width``: floor(amount / width) * width."""
    return (F.floor(col_of(amount) / F.lit(float(width))) * F.lit(width)).cast("bigint")


def value_bucket_label(start: Column | str, width: int = 100) -> Column:
    """'start–start+width-1'; empty text for a null start."""
    start = col_of(start)
    return F.concat_ws(RANGE_DASH, start.cast("string"), (start + F.lit(width - 1)).cast("string"))


def hour_band_start(ts: Column | str, hours: int = 3) -> Column:
    """Start hour of the UTC hour band of width ``hours``."""
    return (F.call_function("div", utc_hour(ts), F.lit(hours)) * F.lit(hours)).cast("bigint")


def hour_band_label(start: Column | str, hours: int = 3) -> Column:
    """'start–start+hours', e.g. '0–3' or '21–24'; empty text for a null start."""
    start = col_of(start)
    return F.concat_ws(RANGE_DASH, start.cast("string"), (start + F.lit(hours)).cast("string"))


def cents(amount: Column | str) -> Column:
    """Money as whole cents, so sums are exact and independent of partitioning.

    Amounts have two decimals; any further ones are rounded.  An amount beyond the range of a bigint fails.
    """
    return F.rint(col_of(amount) * F.lit(100.0)).cast("bigint")


def money(cents_sum: Column | str) -> Column:
    """Cents back to a currency amount (the correctly rounded double)."""
    return col_of(cents_sum) / F.lit(100.0)


def round_ratio(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """num / den rounded half away from zero to ``digits`` decimals, exactly.

    Both sides must be integral.  The rounding is done on integers, so 201/200
    gives 1.01, which rounding the double 1.005 would not.  A zero or null
    divisor gives null.
    """
    p = 10**digits
    x = col_of(num).cast("bigint") * F.lit(p)
    y = col_of(den).cast("bigint")
    q = F.call_function("div", F.abs(x) * F.lit(2) + F.abs(y), F.abs(y) * F.lit(2))
    signed = F.when((x < 0) != (y < 0), -q).otherwise(q)
    return F.when(y != 0, signed / F.lit(float(p)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded num / den; null for a zero divisor."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
