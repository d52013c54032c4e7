"""Column expressions for wall-clock timestamps and the hour key.

Source data has no time zone, so all timestamps are ``timestamp_ntz`` and nothing here depends on
the session time zone or parser policy. The *hour key* is the number of hours since
1970-01-01 00:00. It serves as the star schema's ``time_id``, is stable across runs and months, and
supports plain integer arithmetic.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareweather.functions.values import ColumnOrName, as_column, quote_identifier

# Source formats: M/d/yyyy for dates and M/d/yyyy H:mm[:ss] for trip timestamps.
_DATE_PATTERN = r"(\d{1,2}+)/(\d{1,2}+)/(?!0000)(\d{4}+)"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"( \d{1,2}+:\d\d)(?::[0-5]\d)?+"
_WITH_SECONDS_PATTERN = r"\A[^:]*+:[0-5]\d:[0-5]\d\z"
_MINUTE_SQL_LITERALS = ", ".join(f"'{minute:02d}'" for minute in range(60))
_INTEGER_FORMATS = ("%d", "%02d")

_SUNDAY, _SATURDAY = 1, 7


def _reorder_match_groups(text: ColumnOrName, pattern: str, template: str) -> Column:
    """Reorder the capture groups of a full match by ``template``, leaving range checks to a cast.

    Validates and reorders in one pass. Non-matching text yields only the template's punctuation.
    """
    return F.regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", template)


def parse_day(text: ColumnOrName) -> Column:
    """Parse ``M/d/yyyy`` as a date; null if malformed or out of range."""
    return _reorder_match_groups(text, _DATE_PATTERN, "$3-$1-$2").try_cast("date")


def parse_minute(text: ColumnOrName) -> Column:
    """Parse ``M/d/yyyy H:mm[:ss]``, truncated to the minute; null if malformed or out of range."""
    return _reorder_match_groups(text, _TIMESTAMP_PATTERN, "$3-$1-$2$4").try_cast(
        "timestamp_ntz"
    )


def unpadded(text: ColumnOrName) -> Column:
    """Normalise all valid formats of a date or minute to one string, without the cost of parsing."""
    normalised = F.concat(F.lit("/"), F.substring_index(text, ":", 2))
    for padded, replacement in (("/0", "/"), (" 00", " 0"), (" 0", " ")):
        normalised = F.replace(normalised, F.lit(padded), F.lit(replacement))
    return normalised


def extract_hour_prefix(column: str) -> Column:
    """Extract the unvalidated date and hour prefix; null unless a valid ``:mm[:ss]`` follows."""
    column_sql = quote_identifier(column)
    prefix_sql = f"substring_index({column_sql}, ':', 1)"
    has_minute_suffix = F.expr(
        f"octet_length({column_sql}) = octet_length({prefix_sql}) + length(':00')"
        f" AND substring_index({column_sql}, ':', -1) IN ({_MINUTE_SQL_LITERALS})"
    )
    return F.when(
        has_minute_suffix | F.rlike(column, F.lit(_WITH_SECONDS_PATTERN)),
        F.expr(prefix_sql),
    )


def parse_hour_prefix(prefix: ColumnOrName) -> Column:
    """Parse an ``extract_hour_prefix`` result as the start of that hour; null if invalid."""
    return parse_minute(F.concat(prefix, F.lit(":00")))


def day_format_variants(key: ColumnOrName) -> list[Column]:
    """Return every valid date string for an hour key, possibly with duplicates."""
    day = day_of(key)
    parts = F.month(day), F.dayofmonth(day), F.year(day)
    variants = product(_INTEGER_FORMATS, _INTEGER_FORMATS, ["%04d"])
    return [F.format_string("/".join(formats), *parts) for formats in variants]


def hour_prefix_variants(key: ColumnOrName) -> list[Column]:
    """Return every ``extract_hour_prefix`` value for an hour key, possibly with duplicates."""
    hour = hour_of_day(key)
    variants = product(day_format_variants(key), _INTEGER_FORMATS)
    return [
        F.format_string(f"%s {hour_format}", day, hour) for day, hour_format in variants
    ]


def epoch() -> Column:
    """Return the wall-clock timestamp of hour key 0."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def hour_key(moment: ColumnOrName) -> Column:
    """Return the hour key of a timestamp."""
    return _midnight_key(moment) + F.hour(moment)


def day_hour_key(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the hour key for a date and hour; null unless the hour is 0 to 23."""
    hour = as_column(hour)
    return _midnight_key(day) + F.when(hour.between(0, 23), hour)


def _midnight_key(moment: ColumnOrName) -> Column:
    return F.unix_date(as_column(moment).cast("date")).cast("long") * 24


def hour_start(key: ColumnOrName) -> Column:
    """Return the start timestamp of an hour key."""
    return epoch() + F.expr("INTERVAL 1 HOUR") * as_column(key)


def day_of(key: ColumnOrName) -> Column:
    """Return the date of an hour key."""
    return F.date_from_unix_date(F.floor(as_column(key) / 24).cast("int"))


def week_of(key: ColumnOrName) -> Column:
    """Return the Monday of an hour key's week."""
    return F.trunc(day_of(key), "week")


def month_of(key: ColumnOrName) -> Column:
    """Return the first day of an hour key's month."""
    return first_of_month(day_of(key))


def first_of_month(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(moment).cast("date"), "month")


def hour_of_day(key: ColumnOrName) -> Column:
    """Return an hour key's hour of day, from 0 to 23."""
    return F.pmod(key, F.lit(24)).cast("int")


def weekday_of(key: ColumnOrName) -> Column:
    """Return an hour key's day of week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(day_of(key))


def is_weekend(key: ColumnOrName) -> Column:
    """Return whether an hour key falls on a Saturday or Sunday."""
    return weekday_of(key).isin(_SUNDAY, _SATURDAY)


def day_slot(key: ColumnOrName) -> Column:
    """Return the hour of day as 0 to 23 on weekdays and 24 to 47 at weekends."""
    return hour_of_day(key) + 24 * is_weekend(key).cast("int")


def calendar_parts(key: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension's calendar columns for an hour key."""
    day = day_of(key)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "weekday": F.dayofweek(day),
        "hour": hour_of_day(key),
    }


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole wall-clock minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((as_column(end) - as_column(start)).cast("long") / 60).cast("long")
