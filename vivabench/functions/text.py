"""SQL expressions for text processing. Whitespace always means Unicode whitespace."""

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def has_content(text: str) -> str:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return f"({text} RLIKE r'{NON_WHITESPACE_PATTERN}')"


def words(text: str) -> str:
    """Split the text into whitespace-delimited tokens, preserving order."""
    return f"regexp_extract_all({text}, r'{NON_WHITESPACE_PATTERN}+', 0)"


def escape_newlines(text: str) -> str:
    """Escape backslashes, line feeds and carriage returns so that the text can be restored exactly."""
    return rf"replace(replace(replace({text}, '\\', '\\\\'), '\n', '\\n'), '\r', '\\r')"


def escape_json_string(text: str) -> str:
    """Escape the text for use in a JSON string, without the surrounding quotes."""
    json_array = f"to_json(array({text}))"
    return rf"""IF({text} RLIKE r'["\\\x00-\x1f]', substr({json_array}, 3, length({json_array}) - 4), {text})"""


def fingerprint(text: str) -> str:
    """Hash the text with SHA-256 for use as a compact join key."""
    return f"unhex(sha2({text}, 256))"
