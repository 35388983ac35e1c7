"""Column expressions used by the KPI operators."""

from kpiloom.functions.dates import (
    ISO_DATE_PATTERN,
    NAT_LABEL,
    as_timestamp,
    month_end,
    month_label,
    month_start,
    parse_time_lenient,
    parse_time_strict,
    quarter_label,
    run_stamp,
    whole_days,
    year_label,
)
from kpiloom.functions.numeric import (
    exact_sum,
    money,
    nan_to_null,
    presence_flag,
    round_half_even,
    safe_ratio,
)

__all__ = [
    "ISO_DATE_PATTERN", "NAT_LABEL", "as_timestamp", "month_end", "month_label", "month_start",
    "parse_time_lenient", "parse_time_strict", "quarter_label", "run_stamp", "whole_days",
    "year_label", "exact_sum", "money", "nan_to_null", "presence_flag", "round_half_even",
    "safe_ratio",
]
