"""Column expressions used by the transforms; all are built-in Spark functions."""

from consoflow.functions.columns import (
    decode_windows_1252,
    exact_total,
    is_exactly,
    not_matching,
    null_safe_not_in_year,
    offset_account,
    opening_account,
    period_key,
    reverse_amount,
    as_text,
    as_date_text,
)
from consoflow.functions.dates import (
    format_period_text,
    parse_period_text,
    serial_to_date,
    shift_days,
    shift_months,
)

__all__ = [
    "as_date_text",
    "as_text",
    "decode_windows_1252",
    "exact_total",
    "format_period_text",
    "is_exactly",
    "not_matching",
    "null_safe_not_in_year",
    "offset_account",
    "opening_account",
    "parse_period_text",
    "period_key",
    "reverse_amount",
    "serial_to_date",
    "shift_days",
    "shift_months",
]
