"""Column expressions for bar times, pairs and minute arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Times are ``timestamp_ntz`` broker clock readings.  Nothing
here goes through the session time zone: truncations are rebuilt from date
parts and differences are taken as day-time intervals, so a daylight-saving
date never shifts a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar file names carry the pair only in the name: DAT_MT_<PAIR>_M1_<yyyyMM>.csv
# or <PAIR>s.csv, in either letter case.
PAIR_IN_FILE_NAME = r"([A-Z]{6})(?:_M1_|S\.CSV$)"
# Exact text forms of bar_date (yyyy.MM.dd) and bar_time (HH:mm).
BAR_DATE_TEXT = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"
BAR_TIME_TEXT = r"^[0-9]{2}:[0-9]{2}\z"


def pair_from_file_name(file_name: Column) -> Column:
    """Six-letter pair symbol from a bar file name, upper case; null if absent."""
    return F.get(F.regexp_extract_all(F.upper(file_name), F.lit(PAIR_IN_FILE_NAME), F.lit(1)), F.lit(0))


def bar_timestamp(bar_date: Column, bar_time: Column) -> Column:
    """``yyyy.MM.dd`` plus ``HH:mm`` as a zoneless timestamp.

    Null unless both texts have exactly that shape and name a real calendar
    date and clock time (so ``2025.02.30``, `` 9:05`` and ``24:00`` are null).
    """
    shaped = bar_date.rlike(BAR_DATE_TEXT) & bar_time.rlike(BAR_TIME_TEXT)
    text = F.concat(F.replace(bar_date, F.lit("."), F.lit("-")), F.lit(" "), bar_time)
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def minute_of_hour(ts: Column) -> Column:
    return F.minute(ts).cast("int")


def minute_of_day(ts: Column) -> Column:
    """Minutes since midnight as a double (0 to 1439)."""
    return (F.hour(ts) * 60 + F.minute(ts)).cast("double")


def grid_minute(minute: Column) -> Column:
    """Round a minute of the hour up to a multiple of five."""
    return (F.ceil(minute / F.lit(5.0)) * 5).cast("int")


def set_minute(ts: Column, minute: Column) -> Column:
    """The same date and hour as ``ts`` with the minute (and seconds) replaced."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, F.lit(0)
    )


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its clock hour, without any time-zone conversion."""
    return set_minute(ts, F.lit(0))


def day_start(ts: Column) -> Column:
    """Midnight of the day of ``ts`` as a zoneless timestamp."""
    return F.to_date(ts).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def year_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def interval_micros(interval: Column) -> Column:
    """Exact microseconds in a day-time interval, as a bigint."""
    return (
        F.extract(F.lit("DAY"), interval).cast("long") * 86_400_000_000
        + F.extract(F.lit("HOUR"), interval).cast("long") * 3_600_000_000
        + F.extract(F.lit("MINUTE"), interval).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), interval) * 1_000_000).cast("long")
    )


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Wall-clock minutes from ``start`` to ``end`` as a double (null if either is)."""
    return interval_micros(end - start).cast("double") / F.lit(60_000_000.0)


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole wall-clock minutes from ``start`` to ``end`` as a bigint."""
    return F.floor(interval_micros(end - start) / F.lit(60_000_000)).cast("long")


def compact_time_key(ts: Column) -> Column:
    """``yyyyMMddHHmm`` as a bigint, e.g. 2025-03-04 09:05 gives 202503040905."""
    return (
        F.year(ts).cast("long") * 100_000_000
        + F.month(ts).cast("long") * 1_000_000
        + F.dayofmonth(ts).cast("long") * 10_000
        + F.hour(ts).cast("long") * 100
        + F.minute(ts).cast("long")
    )


def bar_key(ts: Column) -> Column:
    """The time as bar files write it: ``yyyy.MM.dd HH:mm``."""
    return F.translate(F.substring(ts.cast("string"), 1, 16), "-", ".")


def signal_time_text(ts: Column) -> Column:
    """The time as signal files write it: ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(ts.cast("string"), 1, 19)


def weekday_index(ts: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return (F.dayofweek(ts) + 5) % 7


def trading_minutes_before(ts: Column) -> Column:
    """Monday-to-Friday minutes from 1970-01-05 (a Monday) up to, excluding, ``ts``.

    The difference of two such counts is the number of trading minutes in a
    half-open range, which makes weekend-skipping arithmetic exact.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-05").cast("date")).cast("long")
    weeks = F.floor(days / F.lit(7)).cast("long")
    day_in_week = days - weeks * 7
    minute_in_day = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    in_week = F.when(day_in_week < 5, day_in_week * 1440 + minute_in_day).otherwise(F.lit(5 * 1440))
    return weeks * (5 * 1440) + in_week


def is_trading_minute(ts: Column) -> Column:
    return weekday_index(ts) < 5
