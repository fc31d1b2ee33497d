"""Source timestamp parsing and UTC date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once

_ISO_TIME_PATTERN = (
    r"\A\d\d\d\d-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)

# An uppercased RFC 822 date. Capture groups: day, month, year, hour, minute, second, zone.
_FEED_TIME_PATTERN = (
    r"\A(?:[A-Z]+\s*,?\s*)?(\d{1,2})\s+([A-Z]{3})[A-Z]*\s+(\d{4}|\d{2})\s+"
    r"(\d{1,2}):(\d\d)(?::(\d\d))?\s*([A-Z]+|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?\z"
)
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# RFC 822 zone names and their fixed offsets in hours. A missing zone defaults to UTC.
_ZONE_OFFSET_HOURS = {
    "": 0,
    "Z": 0,
    "UT": 0,
    "UTC": 0,
    "GMT": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}


def parse_iso_timestamp_sql(text: str) -> str:
    """Build a SQL expression that parses an ISO 8601 string to a timestamp, or null if it is invalid.

    A missing time defaults to midnight and a missing zone to UTC. The format is validated first because a
    plain cast also accepts `2025` and `2025-3-1`. Seconds and zone are filled in because the cast
    would otherwise reject `10:00Z` and interpret `10:00` in the session time zone.
    """
    seconds_suffix = f"if(substr({text}, 17, 1) = ':', '', ':00')"
    zone_suffix = (
        f"if(endswith({text}, 'Z') OR substr({text}, -6, 1) IN ('+', '-'), '', 'Z')"
    )
    normalized = (
        f"if(length({text}) = 10, concat({text}, 'T00:00:00Z'),"
        f" concat(substr({text}, 1, 16), {seconds_suffix}, substr({text}, 17), {zone_suffix}))"
    )
    return f"CASE WHEN {text} RLIKE r'{_ISO_TIME_PATTERN}' THEN try_cast({normalized} AS TIMESTAMP_LTZ) END"


def utc_day_sql(timestamp: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def instant(column: str) -> Column:
    """Parse the named ISO 8601 string column to a timestamp; see `parse_iso_timestamp_sql`."""
    return F.expr(parse_iso_timestamp_sql(column))


def utc_day(column: str) -> Column:
    """Return the UTC date of the named timestamp column."""
    return F.expr(utc_day_sql(column))


def year_month(date: Column | str) -> Column:
    return F.date_format(date, "yyyy-MM")


def month_index(date: Column | str) -> Column:
    """Return a sequential calendar month number for use in range-based window frames."""
    return F.year(date) * 12 + F.month(date)


def truncate_to_seconds(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def feed_time_to_iso(text: Column) -> Column:
    """Convert an RFC 822 date to UTC `YYYY-MM-DDTHH:MM:SS+00:00`, or null if it cannot be parsed.

    Fields are parsed manually because Spark's datetime patterns apply daylight saving time to zone names
    and map every two-digit year to the 2000s.
    """
    matched_date = F.regexp_substr(F.upper(text), F.lit(_FEED_TIME_PATTERN))
    return bind_once(
        F.split(
            F.regexp_replace(matched_date, _FEED_TIME_PATTERN, "$1 $2 $3 $4 $5 0$6 $7"),
            " ",
        ),
        _format_utc_iso,
    )


def _format_utc_iso(parts: Column) -> Column:
    day, year, hour, minute, second = (
        parts[index].cast("int") for index in (0, 2, 3, 4, 5)
    )
    month = F.find_in_set(parts[1], F.lit(",".join(_MONTHS)))
    century = F.when(F.length(parts[2]) == 4, 0).when(year < 90, 2000).otherwise(1900)
    local_ts = F.try_make_timestamp_ntz(
        century + year, month, day, hour, minute, second
    )
    utc_ts = F.timestamp_add("MINUTE", -_zone_offset_minutes(parts[6]), local_ts)
    return F.concat(
        F.replace(utc_ts.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def _zone_offset_minutes(zone: Column) -> Column:
    named_offsets = ", ".join(
        f"'{name}', {hours * 60}" for name, hours in _ZONE_OFFSET_HOURS.items()
    )
    hhmm = F.replace(zone, F.lit(":")).try_cast("int")
    numeric_offset = (hhmm / 100).cast("int") * 60 + hhmm % 100
    return F.coalesce(
        F.try_element_at(F.expr(f"map({named_offsets})"), zone), numeric_offset
    )
