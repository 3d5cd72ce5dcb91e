"""SQL expression builders for dates and timestamps, all independent of the session time zone."""

from riskloom.functions.sql import literal
from riskloom.functions.text import matches
from riskloom.schema import CALENDAR_COLUMNS

MICROS_PER_DAY = 86_400_000_000

# Accepted ISO 8601 formats: a date, or a date and time with an optional UTC offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, defaulting to UTC. Other formats and invalid dates yield null."""
    iso_pattern = literal(rf"(?U)\A\s*({_DATE}(?:{_TIME}{_ZONE}?)?)\s*\z")
    normalized = f"regexp_extract({text}, {iso_pattern}, 1)"
    for pattern, suffix in ((_DATE, "T00:00:00"), (_DATE + _TIME, "Z")):
        normalized = f"regexp_replace({normalized}, {literal(f'^{pattern}$')}, {literal(f'$0{suffix}')})"
    return f"try_cast(if({matches(text, _DATE + _TIME + _ZONE)}, {text}, {normalized}) AS timestamp)"


def as_timestamp(expr: str, data_type: str) -> str:
    """Convert a value of the given Spark type to a timestamp, treating timezone-naive values as UTC."""
    return expr if data_type == "timestamp" else parse_timestamp(f"string({expr})")


def to_local_timestamp(timestamp: str, time_zone: str) -> str:
    """Convert a timestamp to local time in ``time_zone``, as a TIMESTAMP_NTZ."""
    micros = f"unix_micros(from_utc_timestamp({timestamp}, {literal(time_zone)}))"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's month in UTC."""
    return f"trunc(date({to_local_timestamp(timestamp, 'UTC')}), 'MONTH')"


def calendar_parts(local_time: str) -> dict[str, str]:
    """Extract the hour, day of month, month and year of a local timestamp, keyed by feature name."""
    parts = ("hour", "dayofmonth", "month", "year")
    return {
        name: f"{part}({local_time})"
        for name, part in zip(CALENDAR_COLUMNS, parts, strict=True)
    }


def whole_days_between(start: str, end: str) -> str:
    """Count the full 24-hour periods, rather than calendar days, between two timestamps."""
    return f"(unix_micros({end}) - unix_micros({start})) DIV {MICROS_PER_DAY}"
