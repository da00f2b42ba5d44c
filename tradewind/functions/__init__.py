"""Column expressions shared by the models (all built-in Spark SQL, no Python UDFs)."""

from tradewind.functions.expressions import (
    add_days,
    calendar_days,
    delay_flag,
    elapsed_days,
    hours_between,
    map_values,
    parse_timestamp_text,
    round_half_even,
    score_as_int,
    segment_by_rules,
    valid_score,
)

__all__ = [
    "add_days",
    "calendar_days",
    "delay_flag",
    "elapsed_days",
    "hours_between",
    "map_values",
    "parse_timestamp_text",
    "round_half_even",
    "score_as_int",
    "segment_by_rules",
    "valid_score",
]
