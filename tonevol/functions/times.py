"""Strict parsing of feed timestamp strings into UTC timestamps and dates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:[0-5]\d(?:\.\d++)?"
_OFFSET_PATTERN = r"Z|[+-]\d\d:\d\d"
ISO_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_OFFSET_PATTERN})?)?\z"
)


class TimeFormat(NamedTuple):
    """A timestamp format: a full-match regex (``shape``) and a Spark ``pattern`` for its capture group.

    The pattern must include a UTC offset. For formats without one, ``suffix`` supplies it.
    """

    shape: str
    pattern: str
    suffix: str = ""

    def parse(self, text: Column) -> Column:
        """Parse a string in this format into a timestamp, ignoring case. Return null if it is invalid."""
        group = F.regexp_extract(text, rf"(?i)^{self.shape}\z", 1)
        parsed = F.try_to_timestamp(
            F.concat(group, F.lit(self.suffix)), F.lit(self.pattern)
        )
        return F.when(group != "", parsed)


_WEEKDAY = "(?:mon|tue|wed|thu|fri|sat|sun)"
_MONTH = "[a-z]{3}"
_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE_PATTERN = r"(?:[01]?\d|2[0-3]):\d\d"
_RFC_2822_PATTERN = rf"\d\d? {_MONTH} {_YEAR} {_HOUR_MINUTE_PATTERN}:\d\d"
_UTC_OFFSET = " +0000"
# Optional formats in addition to ISO 8601, each preceded by an example.
TIME_FORMATS = {
    # 3/1/2020 23:30
    "month-first": TimeFormat(
        rf"(\d\d?/\d\d?/{_YEAR}(?: {_HOUR_MINUTE_PATTERN}(?::\d\d)?)?)",
        "M/d/yyyy[ H:mm[:ss]] xx",
        _UTC_OFFSET,
    ),
    # Sun Mar 01 23:30:00 -0500 2020
    "year-last": TimeFormat(
        rf"{_WEEKDAY} ({_MONTH} \d\d? {_HOUR_MINUTE_PATTERN}:\d\d [+-]\d{{4}} {_YEAR})",
        "MMM d H:mm:ss xx yyyy",
    ),
    # Sun, 1 Mar 2020 23:30:00 +0530
    "mail": TimeFormat(
        rf"{_WEEKDAY}, ({_RFC_2822_PATTERN} [+-]\d{{4}})", "d MMM yyyy H:mm:ss xx"
    ),
    # Sun, 01 Mar 2020 23:30:00 GMT
    "http": TimeFormat(
        rf"{_WEEKDAY}, ({_RFC_2822_PATTERN}) GMT", "d MMM yyyy H:mm:ss xx", _UTC_OFFSET
    ),
    # Mar 1, 2020 11:30 PM
    "month-name": TimeFormat(
        rf"({_MONTH} \d\d?, {_YEAR}(?: (?:0?[1-9]|1[0-2]):\d\d [ap]m)?)",
        "MMM d, yyyy[ h:mm a] xx",
        _UTC_OFFSET,
    ),
}


def parse_instant(text: Column, forms: Sequence[str] = ()) -> Column:
    """Parse a timestamp in ISO 8601 or one of the named ``TIME_FORMATS``, or return null.

    A missing offset defaults to UTC, and a missing time defaults to midnight.
    """
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.octet_length(text) == 10, "T00:00:00Z")
        .when(has_offset, "")
        .otherwise("Z")
    )
    iso = F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN), F.concat(text, suffix).try_cast("timestamp")
    )
    return F.coalesce(iso, *[TIME_FORMATS[name].parse(text) for name in forms])


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_day = F.floor(seconds / SECONDS_PER_DAY)
    return F.when(
        epoch_day.between(FIRST_DAY, LAST_DAY),
        F.date_from_unix_date(epoch_day.cast("int")),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(F.unix_seconds(timestamp))
