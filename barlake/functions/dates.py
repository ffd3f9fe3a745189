"""Column expressions for dates, times of day and timezone-naive timestamps (``timestamp_ntz``).

Values are never converted to timezone-aware timestamps, so results do not depend on the session time
zone, even during the hour skipped by daylight saving time.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    concat,
    date_from_unix_date,
    datediff,
    floor,
    greatest,
    inline,
    lit,
    lpad,
    replace,
    sequence,
    struct,
    substring,
    timestamp_add,
    transform,
    trunc,
    unix_date,
    when,
)

MINUTES_PER_DAY = 24 * 60
LOOKBACK_MONTHS = 12
LEDGER_TIME_PATTERN = "%Y-%m-%d %H:%M:%S"

# Maps each supported strftime directive to its datetime field and zero-padded width.
TIME_DIRECTIVES = {
    "%Y": ("year", 4),
    "%m": ("month", 2),
    "%d": ("day", 2),
    "%H": ("hour", 2),
    "%M": ("minute", 2),
    "%S": ("second", 2),
}

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, or a date-only string as midnight, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE}(?: {_CLOCK}:[0-5][0-9])?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_key_date(object_key: Column) -> Column:
    """Parse the date prefix of an object key, returning null if it is missing or invalid."""
    return parse_date(substring(object_key, 1, 10))


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit`` fails on dates before the year 1000, which corrupt bars can contain."""
    return lit(day.isoformat()).cast("date")


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def format_time(moment: Column, pattern: Column) -> Column:
    """Format a timestamp using a per-row pattern of :data:`TIME_DIRECTIVES`."""
    for directive, (field, width) in TIME_DIRECTIVES.items():
        pattern = replace(
            pattern, lit(directive), _zero_pad(call_function(field, moment), width)
        )
    return pattern


def minute_of_day(clock: Column) -> Column:
    """Convert a strict ``HH:mm`` time to minutes since midnight, returning null if invalid."""
    minutes = substring(clock, 1, 2).try_cast("int") * 60 + substring(
        clock, 4, 2
    ).try_cast("int")
    return when(is_clock_time(clock), minutes)


def is_clock_time(clock: Column) -> Column:
    """Check whether a string is a strict ``HH:mm`` time from 00:00 to 23:59."""
    return clock.rlike(rf"\A{_CLOCK}\z")


def format_clock_time(minute: Column) -> Column:
    """Format minutes since midnight as ``HH:mm``."""
    return concat(_zero_pad(floor(minute / 60), 2), lit(":"), _zero_pad(minute % 60, 2))


def slot_start(minute: Column, slot_minutes: int) -> Column:
    """Round ``minute`` down to the start of its time slot of length ``slot_minutes``."""
    return minute - minute % slot_minutes


def timestamp_at_minute(day: Column, minute: Column) -> Column:
    """Return the ``timestamp_ntz`` that is ``minute`` minutes after midnight on ``day``."""
    return timestamp_add("MINUTE", minute, day.cast("timestamp_ntz"))


def minutes_between(
    start_date: Column, start_minute: Column, end_date: Column, end_minute: Column
) -> Column:
    """Return the minutes between two (date, minute of day) pairs, ignoring daylight saving time."""
    return (
        datediff(end_date, start_date).cast("bigint") * MINUTES_PER_DAY
        + end_minute
        - start_minute
    )


def horizon_date(run_at: Column, months_behind: int = LOOKBACK_MONTHS) -> Column:
    """Return a run's inclusive cutoff date. One year before 29 February resolves to 28 February."""
    return add_months(run_at.cast("date"), -months_behind)


def calendar_days(first: Column, last: Column) -> Column:
    """Return an array of dates from ``first`` to ``last`` inclusive, or null if the range is reversed."""
    epoch_days = when(first <= last, sequence(unix_date(first), unix_date(last)))
    return transform(epoch_days, date_from_unix_date)


def days_in_range(first: Column, last: Column) -> Column:
    """Count the days from ``first`` to ``last`` inclusive, returning 0 if the range is reversed."""
    return greatest(datediff(last, first) + 1, lit(0))


def explode_periods(day: Column, *kinds: str) -> Column:
    """Generate one ``(period_kind, period_start)`` row per kind: day, week (from Monday), month or year."""
    starts = {kind: day if kind == "day" else trunc(day, kind) for kind in kinds}
    periods = [
        struct(lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in starts.items()
    ]
    return inline(array(*periods))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
