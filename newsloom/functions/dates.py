"""Publication date parsing and calendar arithmetic.

Nothing here converts to a timezone-aware timestamp, so results are independent of the session
time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    expr,
    get,
    make_dt_interval,
    regexp_replace,
    split,
    to_date,
    transform,
    trunc,
    try_element_at,
    weekday,
)

from newsloom.functions.expressions import timestamp_literal
from newsloom.functions.text import ascii_lower

RECENT_PERIOD = timedelta(hours=24)

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
# UTC offsets in hours for RFC 822 zone names. Offsets are fixed, with no DST adjustment.
ZONE_OFFSET_HOURS = {
    "GMT": 0,
    "UT": 0,
    "UTC": 0,
    "Z": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

_RFC822_DAY_MONTH = rf"(?:[A-Za-z]+,\s*)?(\d\d?)\s+((?i:{'|'.join(MONTHS)}))\s+"
_RFC822_PATTERN = rf"{_RFC822_DAY_MONTH}(\d{{4}})\s+(\d\d:\d\d(?::\d\d)?)"
_ISO8601_PATTERN = r"(\d{4})-(\d\d)-(\d\d)T(\d\d:\d\d:\d\d)(?:\.\d+)?"
_ZONE = rf"({'|'.join(ZONE_OFFSET_HOURS)})|([+-](?:[01]\d|2[0-3])):?([0-5]\d)"
_DATE_OR_ANY_PATTERN = (
    rf"(?s)\A(?:(?:{_RFC822_PATTERN}|{_ISO8601_PATTERN})\s*(?:{_ZONE})?|.*)\z"
)
# Year, month, day, time and zone from either format's capture groups; all empty for other input.
_DATE_PARTS_REPLACEMENT = "$3$5 $2$6 $1$7 $4$8 $9$10$11"
_MIN_TIMESTAMP = timestamp_literal(datetime.min)
_MAX_TIMESTAMP = timestamp_literal(datetime.max)


def _parts_to_utc(parts: Column) -> Column:
    year, month, day, time, zone = (parts[i] for i in range(5))
    month_pairs = ", ".join(
        f"'{name.lower()}', '{number}'" for number, name in enumerate(MONTHS, 1)
    )
    month_number = coalesce(
        try_element_at(expr(f"map({month_pairs})"), ascii_lower(month)), month
    )
    local_timestamp = concat_ws("T", concat_ws("-", year, month_number, day), time)
    zone_pairs = ", ".join(
        f"'{name}', {100 * hours}" for name, hours in ZONE_OFFSET_HOURS.items()
    )
    hhmm = coalesce(
        try_element_at(expr(f"map('', 0, {zone_pairs})"), zone), zone.try_cast("int")
    )
    offset = make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return local_timestamp.try_cast("timestamp_ntz") - offset


def parse_published_at(text: Column | str) -> Column:
    """Parse an RFC 822 or ISO 8601 date into a UTC timestamp, truncated to seconds.

    Dates without a time zone are treated as UTC. Other formats and invalid dates return null.
    """
    parts = split(
        regexp_replace(text, _DATE_OR_ANY_PATTERN, _DATE_PARTS_REPLACEMENT), " "
    )
    # Wrap in a single-element array so the regex is evaluated once, not on every use of the parts.
    timestamps = transform(array(parts), _parts_to_utc)
    min_ts = expr(_MIN_TIMESTAMP)
    max_ts = expr(_MAX_TIMESTAMP)
    return get(F.filter(timestamps, lambda ts: ts.between(min_ts, max_ts)), 0)


def normalize_partial_date(text: Column | str) -> Column:
    """Expand two-digit years to 1990-2089 and append midnight to date-only strings."""
    for pattern, suffix in (
        (rf"\A{_RFC822_DAY_MONTH}(?=9\d(?!\S))", "19"),
        (rf"\A{_RFC822_DAY_MONTH}(?=[0-8]\d(?!\S))", "20"),
        (rf"\A{_RFC822_DAY_MONTH}\d{{4}}\z", " 00:00"),
        (r"\A\d{4}-\d\d-\d\d\z", "T00:00:00"),
    ):
        text = regexp_replace(text, f"(?<given>{pattern})", "${given}" + suffix)
    return text


def item_day(timestamp: Column | str = "item_date") -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def iso_weekday(timestamp: Column | str = "item_date") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def week_start(timestamp: Column | str = "item_date") -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(item_day(timestamp), "WEEK")


def period_index(column: str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from year 1."""
    seconds = int(duration.total_seconds())
    return expr(f"({column} - {_MIN_TIMESTAMP}) div INTERVAL '{seconds}' SECOND")


def to_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since year 1, for computing differences."""
    return period_index(column, timedelta(seconds=1))


def from_seconds(column: str) -> Column:
    """Convert seconds since year 1 to a timestamp; the inverse of ``to_seconds``."""
    return expr(f"{_MIN_TIMESTAMP} + INTERVAL '1' SECOND * {column}")


def hour_end(column: str) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    hours = f"({column} - {_MIN_TIMESTAMP} + INTERVAL '3599.999999' SECOND) div INTERVAL '1' HOUR"
    return expr(f"{_MIN_TIMESTAMP} + INTERVAL '1' HOUR * ({hours})")


def is_recent(as_of: datetime, column: str = "item_date") -> Column:
    """Check whether a timestamp is strictly after ``as_of`` minus 24 hours; future values count."""
    return expr(f"{column} > {timestamp_literal(as_of - RECENT_PERIOD)}")
