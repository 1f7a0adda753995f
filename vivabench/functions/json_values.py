"""Strict, type-aware access to JSON with an unknown schema.

``from_json`` cannot distinguish ``"5"`` from ``5`` or a missing key from a null value, and the benchmark's rules depend
on both. These helpers read VARIANT values instead. Accessors return null on a type mismatch, so a malformed element
never fails a job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.functions.sql import with_pushdown_barrier, literal

# Spark's parser ignores trailing content after the first value. Parsing `[text, sentinel]` and finding the sentinel
# at index 1 confirms that the text contained exactly one value.
_END_SENTINEL = "end_7c1f0b9e"

# The parser also rounds numbers. Anything but a short integer can be preserved as a string in an object with this key.
NUMBER_LITERAL_KEY = "number_7c1f0b9e"
_NUMBER_PREFIX_PATTERN = (
    r"""\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d{1,18}+(?![\d.eE]))*+)"""
)
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)"
_WRAPPED_NUMBER_PATTERN = rf'\{{"{NUMBER_LITERAL_KEY}":"{_NUMBER_PATTERN}"\}}'


@dataclass(frozen=True)
class Json:
    """A JSON path into a VARIANT expression. Index it by key or array position; properties return SQL expressions."""

    variant: str
    path: str = "$"

    @staticmethod
    def document(name: str) -> "Json":
        """Return the root value of a parsed document."""
        return Json(name)[0]

    @staticmethod
    def documents_in(text: str) -> str:
        """Parse text inside an expression, returning a one-element array, or an empty array if the JSON is invalid."""
        return f"filter(array({_parse_with_sentinel(text)}), parsed -> {_has_sentinel('parsed')})"

    def __getitem__(self, key: str | int) -> "Json":
        return Json(
            self.variant,
            self.path + (f"[{key}]" if isinstance(key, int) else f'["{key}"]'),
        )

    def cast(self, sql_type: str) -> str:
        """Cast the value to ``sql_type``. Within that type, STRUCT matches only objects and BINARY only strings."""
        if self.path == "$" and sql_type == "VARIANT":
            return self.variant
        return f"try_variant_get({self.variant}, {literal(self.path)}, {literal(sql_type)})"

    @property
    def is_present(self) -> str:
        """Whether a value exists at this path, including JSON null."""
        return f"({self.cast('VARIANT')} IS NOT NULL)"

    @property
    def is_null(self) -> str:
        """Whether the value is JSON null, as opposed to missing."""
        return f"is_variant_null({self.cast('VARIANT')})"

    @property
    def is_object(self) -> str:
        return f"({self.cast('STRUCT<>')} IS NOT NULL)"

    @property
    def is_array(self) -> str:
        return f"({self.length} IS NOT NULL)"

    @property
    def length(self) -> str:
        """The number of elements in an array."""
        return f"array_size({self.cast('ARRAY<STRUCT<>>')})"

    @property
    def key_count(self) -> str:
        """The number of keys in an object."""
        return f"array_size(map_keys({self.cast('MAP<STRING, STRUCT<>>')}))"

    @property
    def elements(self) -> str:
        """An array's elements as VARIANTs."""
        return self.cast("ARRAY<VARIANT>")

    @property
    def members(self) -> str:
        """An object's members as a map of keys to VARIANTs."""
        return self.cast("MAP<STRING, VARIANT>")

    @property
    def string(self) -> str:
        """The value of a JSON string. Other types are not coerced."""
        return f"STRING({self.cast('BINARY')})"

    @property
    def integer(self) -> str:
        """The value as a BIGINT, if it is a number with no fraction or exponent that fits in 64 bits."""
        return f"IF({self._sql_type} = 'BIGINT', {self.cast('BIGINT')}, NULL)"

    @property
    def number(self) -> str:
        """Any JSON number as a DOUBLE. Numeric strings are not coerced."""
        is_number = f"substring_index({self._sql_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        return f"IF({is_number}, {self.cast('DOUBLE')}, NULL)"

    @property
    def boolean(self) -> str:
        return f"IF({self._sql_type} = 'BOOLEAN', {self.cast('BOOLEAN')}, NULL)"

    @property
    def kind(self) -> str:
        """The JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'; null if the value is missing."""
        return f"""CASE WHEN {self.is_object} THEN 'object' WHEN {self.is_array} THEN 'array'
            WHEN {self.is_present} THEN coalesce(
                try_element_at(map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null'), {self._sql_type}),
                'number') END"""

    @property
    def _sql_type(self) -> str:
        return f"schema_of_variant({self.cast('VARIANT')})"


DOCUMENT = Json.document("_document")
IS_JSON = "(_document IS NOT NULL)"


def parse_json(df: DataFrame, text: str) -> DataFrame:
    """Parse ``text`` once per row and expose the result through ``DOCUMENT`` and ``IS_JSON``.

    Only a single complete RFC 8259 value without duplicate keys is considered valid JSON.
    """
    return df.selectExpr(
        "*", f"{with_pushdown_barrier(_parse_with_sentinel(text))} AS _parsed"
    ).selectExpr(
        "* EXCEPT (_parsed)",
        f"IF({_has_sentinel('_parsed')}, _parsed, NULL) AS {DOCUMENT.variant}",
    )


def wrap_number_literals(text: str) -> str:
    """Wrap numbers that parsing could alter so their literal text is preserved. Invalid JSON stays invalid."""
    return f"""regexp_replace({text}, r'{_NUMBER_PREFIX_PATTERN}{_NUMBER_PATTERN}', '$1{{"{NUMBER_LITERAL_KEY}":"$2"}}')"""


def unwrap_number_literals(text: str) -> str:
    """Restore the number literals wrapped by ``wrap_number_literals``."""
    return f"regexp_replace({text}, r'{_WRAPPED_NUMBER_PATTERN}', '$1')"


def _parse_with_sentinel(text: str) -> str:
    return f"""try_parse_json(concat('[', {text}, ',{{"{_END_SENTINEL}":{{}}}}]'))"""


def _has_sentinel(parsed: str) -> str:
    return Json(parsed)[1][_END_SENTINEL].is_object
