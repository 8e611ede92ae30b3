"""Scalar column expressions shared by the operators (all JVM built-ins)."""

from fxstrength.functions.columns import (
    bar_key,
    bar_timestamp,
    compact_time_key,
    day_start,
    elapsed_minutes,
    grid_minute,
    hour_start,
    interval_micros,
    is_trading_minute,
    minute_of_day,
    minute_of_hour,
    month_start,
    pair_from_file_name,
    set_minute,
    signal_time_text,
    trading_minutes_before,
    whole_minutes,
    year_start,
)

__all__ = [
    "bar_key",
    "bar_timestamp",
    "compact_time_key",
    "day_start",
    "elapsed_minutes",
    "grid_minute",
    "hour_start",
    "interval_micros",
    "is_trading_minute",
    "minute_of_day",
    "minute_of_hour",
    "month_start",
    "pair_from_file_name",
    "set_minute",
    "signal_time_text",
    "trading_minutes_before",
    "whole_minutes",
    "year_start",
]
