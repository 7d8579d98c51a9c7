"""Scalar column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable event-time text: YYYY-MM-DD, then 'T' or one space, then HH:MM:SS,
# an optional fraction of 1-6 digits and an optional final 'Z'.  \z anchors at
# the very end so a trailing newline does not slip through.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_event_time(c: str | Column) -> Column:
    """Event-time text -> ``timestamp_ntz`` wall-clock value, NULL if unreadable.

    The text must match :data:`EVENT_TIME_PATTERN` and name a real calendar
    date and a time up to 23:59:59; anything else (empty text, surrounding
    spaces, other layouts, impossible dates) reads as NULL.  No zone shift.
    """
    c = _col(c)
    canonical = F.regexp_replace(c, EVENT_TIME_PATTERN, "$1 $2")
    return F.when(c.rlike(EVENT_TIME_PATTERN), canonical.try_cast("timestamp_ntz"))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def is_weekend(ts: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0 (also 0 for a missing time)."""
    return F.when(F.weekday(_col(ts)) >= 5, F.lit(1)).otherwise(F.lit(0))


def time_period(hour: str | Column) -> Column:
    """Right-closed hour bins: 0-6 night, 7-12 morning, 13-18 afternoon, 19-23 evening."""
    h = _col(hour)
    return (F.when(h <= 6, "night").when(h <= 12, "morning")
            .when(h <= 18, "afternoon").when(h <= 23, "evening"))


def calendar_columns(ts: str | Column, with_date: bool = True) -> dict[str, Column]:
    """Calendar parts of an event time, keyed by output column name."""
    t = _col(ts)
    cols = {
        "transaction_hour": F.hour(t),
        "transaction_day": F.weekday(t),
        "transaction_month": F.month(t),
        "transaction_year": F.year(t),
    }
    if with_date:
        cols["transaction_date"] = F.to_date(t)
    cols["time_period"] = time_period(F.hour(t))
    cols["is_weekend"] = is_weekend(t)
    return cols


def log_transform(c: str | Column, offset: float = 1.0) -> Column:
    """``log1p(abs(x) + offset)``; with the default offset that is ln(|x| + 2)."""
    return F.log1p(F.abs(_col(c)) + F.lit(offset))


def safe_divide(numerator: str | Column, denominator: str | Column, default: float = 0.0) -> Column:
    """``n / d``, or ``default`` where ``d = 0``; a missing ``d`` stays missing."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d == 0, F.lit(default)).otherwise(F.try_divide(n, d))


def credit_score(p: str | Column) -> Column:
    """850 - 550 p truncated toward zero, clamped to 300..850; NULL for NULL p."""
    p = _col(p)
    raw = (F.lit(850.0) - p * F.lit(550.0))
    truncated = F.when(raw >= 0, F.floor(raw)).otherwise(F.ceil(raw)).cast("int")
    return F.when(p.isNotNull(), F.greatest(F.lit(300), F.least(F.lit(850), truncated)))


def confidence_level(p: str | Column) -> Column:
    """high beyond 0.3/0.7, medium beyond 0.4/0.6, else low; NULL for NULL p."""
    p = _col(p)
    return (F.when((p < 0.3) | (p > 0.7), "high")
            .when((p < 0.4) | (p > 0.6), "medium")
            .when(p.isNotNull(), "low"))


def risk_category(p: str | Column) -> Column:
    """high when p > 0.5, else low; NULL for NULL p."""
    p = _col(p)
    return F.when(p > 0.5, "high").when(p.isNotNull(), "low")


def as_text(c: str | Column) -> Column:
    """A category value as exact text (integers as their decimal digits)."""
    return _col(c).cast("string")
