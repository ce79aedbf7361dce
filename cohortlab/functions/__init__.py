"""Column expressions and small numeric helpers used by the operators."""

from cohortlab.functions.columns import (
    cents,
    hour_band_label,
    hour_band_start,
    is_weekend,
    money,
    parse_instant,
    round_ratio,
    safe_ratio,
    utc_date,
    utc_hour,
    value_bucket_label,
    value_bucket_start,
    weekday_index,
    weekday_name,
)

__all__ = [
    "cents",
    "hour_band_label",
    "hour_band_start",
    "is_weekend",
    "money",
    "parse_instant",
    "round_ratio",
    "safe_ratio",
    "utc_date",
    "utc_hour",
    "value_bucket_label",
    "value_bucket_start",
    "weekday_index",
    "weekday_name",
]
