"""SQL expressions for dates and timestamps. All use UTC regardless of the session time zone."""

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO date, with optional time and UTC offset, as a timestamp; null for any other text."""
    local_datetime = rf"regexp_extract({text}, r'\A.{{10}}(.[\d:.]+)?', 0)"
    padded = f"concat({local_datetime}, substr('0000-00-00T00:00:00', length({local_datetime}) + 1), 'Z')"
    offset_sign = f"CASE substr({text}, -6, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    offset_minutes = f"""IF(length({text}) > 16 AND {offset_sign} IS NOT NULL,
        {offset_sign} * (INT(substr({text}, -5, 2)) * 60 + INT(right({text}, 2))), 0)"""
    return f"""CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}'
        THEN timestamp_micros(unix_micros(try_cast({padded} AS TIMESTAMP_LTZ)) - {offset_minutes} * 60000000L) END"""


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(INT(({epoch_micros} - pmod({epoch_micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp in UTC with microsecond precision, such as ``2025-09-01T08:05:00.120000Z``."""

    def format_component(unit_micros: int, modulus: int, width: int) -> str:
        return f"lpad(STRING(pmod(unix_micros({timestamp}), {unit_micros * modulus}) DIV {unit_micros}), {width}, '0')"

    return f"""concat(STRING({to_utc_date(timestamp)}), 'T', {format_component(3_600_000_000, 24, 2)}, ':',
        {format_component(60_000_000, 60, 2)}, ':', {format_component(1_000_000, 60, 2)}, '.', {format_component(1, 1_000_000, 6)}, 'Z')"""


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to microseconds, rounded to the nearest integer."""
    return round(seconds * 1_000_000)


def micros_between(start: str, end: str) -> str:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def millis_between(start: str, end: str) -> str:
    """Return the whole milliseconds elapsed from ``start`` to a later ``end``."""
    return f"({micros_between(start, end)} DIV 1000)"


def add_seconds(timestamp: str, seconds: float) -> str:
    """Add seconds to a timestamp. Negative values shift it earlier."""
    return f"timestamp_micros(unix_micros({timestamp}) + {seconds_to_micros(seconds)})"
