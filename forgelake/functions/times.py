"""SQL expressions for dates and timestamps. Invalid values return null instead of raising an error."""

from __future__ import annotations

from forgelake.functions.text import bind_variable

# Epoch values of at least this magnitude are treated as milliseconds, and smaller values as seconds.
MIN_EPOCH_MILLIS = 100_000_000_000

# The date built from a bronze row's year, month and day partition columns.
PARTITION_DATE = "try_cast(concat(year, '-', month, '-', day) AS date)"

_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}
# The standard ISO 8601 format, which can be cast directly. A cast alone would also accept zone names and bare times.
_STANDARD_ISO_PATTERN = (
    r"r'^\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?)?$'"
)
# Separators and seconds are optional. Capture groups: year, month, day, hour, minute, second, fraction and offset.
_LENIENT_ISO_PATTERN = (
    r"r'^\s*(?!\d+\s*$)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[Tt ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?([Zz]|[-+]\d\d(?::?\d\d)?)?)?\s*$'"
)


def from_epoch_millis(column: str) -> str:
    """Convert an integer column of epoch milliseconds to a timestamp."""
    return (
        f"CASE WHEN {_in_timestamp_range(column)} THEN timestamp_millis({column}) END"
    )


def from_iso(text: str) -> str:
    """Parse an ISO 8601 string, assuming UTC if it has no offset."""
    return f"CASE {_iso_cases(text)} END"


def from_iso_or_epoch(text: str) -> str:
    """Parse an ISO 8601 string (UTC by default) or an epoch value (seconds or milliseconds, based on magnitude)."""
    number = f"try_cast({text} AS decimal(25,9))"
    millis = f"{number} * if(abs({number}) < {MIN_EPOCH_MILLIS}, 1000, 1)"
    epoch = bind_variable(
        "_millis",
        millis,
        f"if({_in_timestamp_range('_millis')}, timestamp_micros(bigint(_millis * 1000)), NULL)",
    )
    return f"CASE {_iso_cases(text)} ELSE {epoch} END"


def seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds, truncated toward zero. The result is negative if ``end`` is before ``start``."""
    return f"((unix_micros({end}) - unix_micros({start})) div 1000000)"


def seconds_if_ordered(start: str, end: str) -> str:
    """Return whole elapsed seconds, or null if ``end`` is before ``start``."""
    return f"CASE WHEN {end} >= {start} THEN {seconds_between(start, end)} END"


def seconds_unless_negative(start: str, end: str) -> str:
    """Return whole elapsed seconds, or null if negative. Less than a second of clock skew counts as 0."""
    seconds = seconds_between(start, end)
    return f"CASE WHEN {seconds} >= 0 THEN {seconds} END"


def business_micros_between(start: str, end: str) -> str:
    """Return elapsed microseconds, excluding Saturdays and Sundays."""
    micros_per_day = 86_400_000_000

    def weekday_micros(timestamp: str) -> str:
        micros_since_monday = f"(unix_micros({timestamp}) + {3 * micros_per_day})"
        micros_into_week = f"pmod({micros_since_monday}, {7 * micros_per_day})"
        return f"(({micros_since_monday} - {micros_into_week}) div 7 * 5 + least({micros_into_week}, {5 * micros_per_day}))"

    return f"({weekday_micros(end)} - {weekday_micros(start)})"


def time_partition_columns(time_column: str, *levels: str) -> list[str]:
    """Derive zero-padded partition columns, such as year, month and day, from a date or timestamp."""
    return [
        f"date_format({time_column}, '{_PARTITION_FORMATS[level]}') AS {level}"
        for level in levels
    ]


def _iso_cases(text: str) -> str:
    """Build CASE branches that cast standard ISO 8601 directly and other formats after adding separators and zeros."""
    delimited = f"upper(regexp_replace({text}, {_LENIENT_ISO_PATTERN}, '$1-$2-$3T$4:$5:$6.$7$8'))"
    padded = rf"regexp_replace({delimited}, r'(?<=[T:.])(?!\d)', '00')"
    return (
        f"WHEN {text} RLIKE {_STANDARD_ISO_PATTERN} THEN try_cast({text} AS timestamp) "
        f"WHEN {text} RLIKE {_LENIENT_ISO_PATTERN} THEN try_cast({padded} AS timestamp)"
    )


def _in_timestamp_range(epoch_millis: str) -> str:
    """Build a predicate that checks whether epoch milliseconds fall within the years 1 to 9999."""
    return f"{epoch_millis} >= -62135596800000 AND {epoch_millis} <= 253402300799999"
