"""Field types that convert the JSON values of an input record to typed column values."""

from collections.abc import Callable
from dataclasses import dataclass

from vivabench.functions.json_values import NUMBER_LITERAL_KEY, Json
from vivabench.functions.sql import let
from vivabench.functions.text import WHITESPACE_PATTERN


@dataclass(frozen=True)
class RawFieldValue:
    """A raw input value (``json``) and, for numeric fields, its ``normalize_numeric_text`` output (``digits``)."""

    json: Json
    digits: str | None = None

    @property
    def is_given(self) -> str:
        """SQL predicate that is true when the value is neither missing nor null."""
        return f"({self.json.is_present} AND NOT {self.json.is_null})"


@dataclass(frozen=True)
class FieldType:
    """A SQL column type, a converter that yields null for invalid values, and an optional post-conversion cleanup."""

    sql_type: str
    convert: Callable[[RawFieldValue], str]
    clean: Callable[[str], str] | None = None
    is_numeric: bool = False


def normalize_numeric_text(value: Json) -> str:
    """Normalize a number, boolean or digit string to its sign and integer digits, with '.5' for any nonzero fraction.

    Other values yield null or a non-numeric string.
    """
    string_digits = rf"regexp_extract({value.string}, r'\A{WHITESPACE_PATTERN}*([+-]?[0-9]+){WHITESPACE_PATTERN}*\z')"
    case_expr = f"""CASE left(written, 1) WHEN '"' THEN {string_digits} WHEN 't' THEN '1' WHEN 'f' THEN '0'
        WHEN '{{' THEN {_expand_exponent(value[NUMBER_LITERAL_KEY].string)} ELSE written END"""
    return let("written", f"to_json({value.variant})", case_expr)


def _expand_exponent(number_literal: str) -> str:
    """Expand scientific notation by shifting the decimal point within the string, which avoids rounding.

    The integer part is capped at 20 digits, which is enough to detect 64-bit overflow.
    """
    digits = "ltrim('0', regexp_replace(number, '[eE].*|[-.]', ''))"
    exponent = "coalesce(try_cast(regexp_extract(number, '[eE](.*)') AS DOUBLE), 0)"
    point_position = f"INT(least(greatest(length(digits) - length(regexp_extract(number, '[.]([0-9]*)')) + {exponent}, 0), 20))"
    fraction = "IF(length(rtrim('0', digits)) > point, '.5', '')"
    expanded = f"concat(IF(startswith(number, '-'), '-0', '0'), rpad(digits, point, '0'), {fraction})"
    return let(
        "number",
        number_literal,
        let("digits", digits, let("point", point_position, expanded)),
    )


def _to_date_text(value: RawFieldValue) -> str:
    integer = f"coalesce({value.json.integer}, try_cast({value.json[NUMBER_LITERAL_KEY].string} AS BIGINT))"
    return f"coalesce({value.json.string}, STRING(nullif({integer}, 0)))"


# Accepts only strings and leaves them unchanged.
TEXT = FieldType("STRING", lambda value: value.json.string)

# Accepts strings and casts nonzero integers to strings. The result is not validated as a date.
DATE_TEXT = FieldType("STRING", _to_date_text)

# Accepts 64-bit integers (including values like 12.0), booleans as 1 and 0, and digit strings.
INTEGER = FieldType(
    "BIGINT", lambda value: f"try_cast({value.digits} AS BIGINT)", is_numeric=True
)

# Like INTEGER, but stored as a normalized decimal string: "012" becomes "12".
INTEGER_TEXT = FieldType(
    "STRING", lambda value: f"STRING({INTEGER.convert(value)})", is_numeric=True
)

# Like INTEGER, but truncates fractions. Missing, null and negative values become 0.
COUNTER = FieldType(
    "BIGINT",
    lambda value: f"try_cast(substring_index({value.digits}, '.', 1) AS BIGINT)",
    clean=lambda number: f"greatest({number}, 0)",
    is_numeric=True,
)
