"""Predicates and normalisations over single columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and, where they are simple comparisons, reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuvee.schema import LABEL_HIGH, LABEL_LOW

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN (infinity counts as present)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: str | Column) -> Column:
    """True when the value is present and not infinite."""
    c = _col(c)
    return is_present(c) & (F.abs(c) < F.lit(float("inf")))


def _all(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    if not preds:
        return F.lit(True)
    return reduce(lambda a, b: a & b, preds)


def all_present(cols: Iterable[str | Column]) -> Column:
    return _all(is_present(c) for c in cols)


def all_finite(cols: Iterable[str | Column]) -> Column:
    return _all(is_finite(c) for c in cols)


def is_whole_in_range(c: str | Column, low: float = LABEL_LOW, high: float = LABEL_HIGH) -> Column:
    """True for a finite whole number between ``low`` and ``high`` inclusive."""
    c = _col(c)
    return is_finite(c) & (c >= low) & (c <= high) & (F.floor(c) == c)


def label_status(c: str | Column, low: float = LABEL_LOW, high: float = LABEL_HIGH) -> Column:
    """'missing', 'out_of_range', 'fractional' or 'ok'; the first rule that applies wins."""
    c = _col(c)
    return (
        F.when(~is_present(c), F.lit("missing"))
        .when((c < low) | (c > high), F.lit("out_of_range"))
        .when(F.floor(c) != c, F.lit("fractional"))
        .otherwise(F.lit("ok"))
    )


def norm_text(c: str | Column) -> Column:
    """Trim surrounding spaces and lower-case; null stays null."""
    return F.lower(F.trim(_col(c)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding an instant, as a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)
