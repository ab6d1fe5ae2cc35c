"""Column expressions shared by the jobs: exact money sums, percentages,
calendar keys, durations and missing-value tokens.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from cablake.functions.money import exact_money, money_sum, round_cents, trip_cost
from cablake.functions.ratios import exact_pct, exact_ratio_pct
from cablake.functions.timekeys import (
    calendar_date,
    clock_hour,
    duration_seconds,
    month_label,
    month_of_file,
    month_start,
)
from cablake.functions.tokens import MISSING_TOKENS, missing_to_null

__all__ = [
    "exact_money", "money_sum", "round_cents", "trip_cost",
    "exact_pct", "exact_ratio_pct",
    "calendar_date", "clock_hour", "duration_seconds", "month_label", "month_of_file", "month_start",
    "MISSING_TOKENS", "missing_to_null",
]
