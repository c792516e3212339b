"""Column expressions shared by the operators; all stay JVM-side and zone-independent."""

from cardwatch.functions.columns import (
    amount,
    change_time,
    day_start,
    file_day,
    file_day_or_null,
    full_name,
    gap_seconds,
    minus_second,
    minute_field,
    open_end,
    plus_second,
    text_time,
    trim_key,
    try_amount,
    try_text_time,
    ts_literal,
    valid_amount_text,
)
