"""Column expressions: pure ``Column -> Column`` builders, all JVM-side."""

from riskloom.functions.columns import (
    as_text,
    calendar_columns,
    confidence_level,
    credit_score,
    is_weekend,
    log_transform,
    nan_to_null,
    parse_event_time,
    risk_category,
    safe_divide,
    time_period,
    weekday_monday0,
)
