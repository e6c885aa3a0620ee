"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from cuvee.functions.columns import (
    all_finite,
    all_present,
    is_finite,
    is_present,
    is_whole_in_range,
    label_status,
    norm_text,
    utc_date,
    utc_hour_start,
    utc_month,
)

__all__ = [
    "all_finite",
    "all_present",
    "is_finite",
    "is_present",
    "is_whole_in_range",
    "label_status",
    "norm_text",
    "utc_date",
    "utc_hour_start",
    "utc_month",
]
