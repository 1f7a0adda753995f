"""Parse pages into typed records and upsert them into a stored table.

Between these steps, each record is wrapped in an *arrival* row: its ``key``, a ``record`` struct of all its columns,
its page's ``fetch_id`` and ``fetched_at``, and its source position ``place``. The nesting prevents name collisions
with the caller's schema.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from vivabench.functions.fields import (
    COUNTER,
    DATE_TEXT,
    INTEGER,
    INTEGER_TEXT,
    TEXT,
    FieldType,
    RawFieldValue,
    normalize_numeric_text,
)
from vivabench.functions.json_values import (
    DOCUMENT,
    NUMBER_LITERAL_KEY,
    Json,
    parse_json,
    unwrap_number_literals,
    wrap_number_literals,
)
from vivabench.functions.sql import (
    with_pushdown_barrier,
    let,
    listed,
    literal,
    quote_identifier,
)
from vivabench.functions.times import parse_iso_timestamp
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import latest

# Arrivals are ordered by page fetch time, then by source position.
ARRIVAL_ORDER = ("fetched_at", "place")

# Live API records are identified by load and offset; logged records by page and index within the page.
_POSITION_TYPE = (
    "STRUCT<load_id: BIGINT, source_offset: BIGINT, fetch_id: BIGINT, record_no: INT>"
)

_SOURCE_COLUMNS = ("load_id", "page_offset", "fetch_id", "record_no")
_VALIDATION_COLUMNS = ("reason", "bad_fields", "raw_record")
_ELEMENT = Json("_element")


@dataclass(frozen=True)
class RecordSchema:
    """The columns of a record table and its upsert ``key``.

    Each column is read from the JSON key given in ``sources``, defaulting to the column name in camelCase. A record
    missing any ``required`` column is invalid. If ``stamp_key`` is set, the table has an ``api_fetched_at`` column,
    which records can override through that JSON key.

    Fields may have any names. Columns added by the library are prefixed with underscores to avoid collisions.
    """

    fields: Mapping[str, FieldType]
    key: str = "id"
    sources: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    stamp_key: str | None = "import_timestamp"

    def __post_init__(self):
        if len({column.lower() for column in self.fields}) < len(self.fields):
            raise ValueError(
                "Spark cannot tell apart two fields whose names differ only in case."
            )

    @property
    def stamps(self) -> list[str]:
        """The names of the load timestamp columns."""
        return [
            self.added(column)
            for column in ["created_at", "api_fetched_at"][: 2 if self.stamp_key else 1]
        ]

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL type of each column: fields first, then load timestamps."""
        return {
            column: dtype.sql_type for column, dtype in self.fields.items()
        } | dict.fromkeys(self.stamps, "TIMESTAMP")

    @property
    def table_schema(self) -> str:
        """The table schema as a DDL string."""
        return listed(
            f"{quote_identifier(column)} {sql_type}"
            for column, sql_type in self.column_types.items()
        )

    @property
    def arrival_schema(self) -> str:
        """The arrival schema as a DDL string."""
        key_type = self.column_types[self.key]
        record_type = f"STRUCT<{self.table_schema}>"
        return f"key {key_type}, record {record_type}, fetch_id BIGINT, fetched_at TIMESTAMP, place {_POSITION_TYPE}"

    def source_of(self, column: str) -> str:
        """Return the source JSON key for a column."""
        return self.sources.get(column) or to_json_key(column)

    def added(self, column: str) -> str:
        """Return a name for a library-added column that does not collide with any field."""
        conflict = _find_most_prefixed_column(self.fields, column)
        return f"_{conflict.lower()}" if conflict else column


# The fields of an academic record, in the column order of the stored table.
STUDENT_RECORD = RecordSchema(
    {
        "id": INTEGER,
        "id_ref_integracion_alumno": INTEGER_TEXT,
        "id_ref_plan": INTEGER_TEXT,
        "id_ref_version_plan": INTEGER_TEXT,
        "id_ref_nodo": INTEGER_TEXT,
        "id_ref_universidad": INTEGER_TEXT,
        "id_ref_tipo_estudio": INTEGER_TEXT,
        "fecha_apertura": DATE_TEXT,
        "universidad_display_name": TEXT,
        "centro_estudio_display_name": TEXT,
        "tipo_estudio_display_name": TEXT,
        "titulo_display_name": TEXT,
        "id_ref_tipo_documento_identificacion_pais": TEXT,
        "alumno_nro_doc_identificacion": TEXT,
        "alumno_nombre": TEXT,
        "alumno_apellido1": TEXT,
        "alumno_apellido2": TEXT,
        "nombre_estudio": TEXT,
        "nombre_plan": TEXT,
        "acronimo_universidad": TEXT,
        "id_universidad": INTEGER,
        "estado_display_name": TEXT,
        "tipo_situacion_display_name": TEXT,
        "display_name_documento_identificacion_alumno": TEXT,
        "display_name_nombre_alumno": TEXT,
        "count_seguimientos": COUNTER,
        "count_anotaciones": COUNTER,
        "count_relacionados": COUNTER,
    }
)

# A directory with one row per student, built from the same pages.
STUDENT_DIRECTORY = RecordSchema(
    {
        "student_id": INTEGER,
        "university_id": INTEGER,
        "display_name": TEXT,
        "document_no": TEXT,
        "follow_ups": COUNTER,
    },
    key="student_id",
    sources={
        "student_id": "idRefIntegracionAlumno",
        "university_id": "idUniversidad",
        "display_name": "displayNameNombreAlumno",
        "document_no": "alumnoNroDocIdentificacion",
        "follow_ups": "countSeguimientos",
    },
    required=["student_id"],
    stamp_key=None,
)


def to_json_key(column: str) -> str:
    """Convert a column name to the camelCase used by the record service, preserving leading underscores."""
    return re.sub("(?<=[^_])_([^_]+)", lambda match: match[1].capitalize(), column)


def validate_records(
    pages: DataFrame, schema: RecordSchema = STUDENT_RECORD
) -> DataFrame:
    """Return one typed, timestamped row per element of each page's ``data``, limited to its index ``spans`` if given.

    ``created_at`` is the page's fetch time, as is ``api_fetched_at`` unless the record has its own timestamp. An
    invalid element has a ``reason`` ('not_object' or 'bad_field'), its invalid keys in ``bad_fields`` and its JSON in
    ``raw_record``. Split the result with ``get_valid_records`` and ``get_rejected_records``. Each page is parsed once.
    """
    json_fields = {
        column: _get_json_field(schema.source_of(column)) for column in schema.fields
    }
    # All numeric fields share a single exact-conversion expression to keep the query plan small.
    numeric_columns = [
        column for column, dtype in schema.fields.items() if dtype.is_numeric
    ]
    numeric_array = f"CAST(array({listed(json_fields[column].variant for column in numeric_columns)}) AS ARRAY<VARIANT>)"
    digit_exprs = {
        column: f"_digits[{index}]" for index, column in enumerate(numeric_columns)
    }

    conversion_exprs = []
    output_exprs = []
    error_checks = defaultdict(list)
    for index, (column, dtype) in enumerate(schema.fields.items()):
        alias = f"_field_{index}"
        value = RawFieldValue(json_fields[column], digit_exprs.get(column))
        conversion_exprs.append(f"{dtype.convert(value)} AS {alias}")
        output_exprs.append(dtype.clean(alias) if dtype.clean else alias)
        error_checks[schema.source_of(column)].append(
            f"{alias} IS NULL AND ({value.is_given} OR {column in schema.required})"
        )
    output_exprs.append("fetched_at")
    if schema.stamp_key:
        raw_timestamp = _get_json_field(schema.stamp_key)
        parsed_timestamp = let(
            "stamp", raw_timestamp.string, parse_iso_timestamp("stamp")
        )
        conversion_exprs.append(
            f"IF({raw_timestamp.is_present}, {parsed_timestamp}, fetched_at) AS _stamp"
        )
        output_exprs.append("_stamp")
        error_checks[schema.stamp_key].append(
            f"_stamp IS NULL AND {raw_timestamp.string} IS NULL"
        )
    invalid_keys = listed(
        f"IF({' OR '.join(error_checks[key])}, {literal(key)}, NULL)"
        for key in sorted(error_checks)
    )
    is_object = (
        f"_members IS NOT NULL AND NOT {_get_json_field(NUMBER_LITERAL_KEY).is_present}"
    )
    bad_fields_expr = with_pushdown_barrier(
        f"IF({is_object}, concat_ws(',', {invalid_keys}), NULL)"
    )
    return (
        _explode_elements(pages, [*error_checks, NUMBER_LITERAL_KEY])
        .selectExpr(
            "*",
            f"transform({numeric_array}, value -> {normalize_numeric_text(Json('value'))}) AS _digits",
        )
        .selectExpr("*", *conversion_exprs)
        .selectExpr("*", f"{bad_fields_expr} AS _bad")
        .selectExpr(
            *_SOURCE_COLUMNS,
            *output_exprs,
            "CASE WHEN _bad IS NULL THEN 'not_object' WHEN _bad <> '' THEN 'bad_field' END",
            "nullif(_bad, '')",
            f"IF(_bad = '', NULL, {unwrap_number_literals('to_json(_element)')})",
        )
        .toDF(
            *map(schema.added, _SOURCE_COLUMNS),
            *schema.column_types,
            *map(schema.added, _VALIDATION_COLUMNS),
        )
    )


def _explode_elements(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each page's ``data`` into JSON elements, extracting ``keys`` from objects into ``_members``."""
    members_expr = _ELEMENT.cast(
        f"STRUCT<{listed(f'{quote_identifier(key)}: VARIANT' for key in keys)}>"
    )
    spans = ["spans"] if "spans" in pages.columns else []
    elements = parse_json(pages, wrap_number_literals("body")).selectExpr(
        *_SOURCE_COLUMNS[:3],
        "fetched_at",
        *spans,
        f"posexplode({DOCUMENT['data'].elements}) AS (record_no, _element)",
    )
    if spans:
        elements = elements.filter(
            "exists(spans, span -> span.start <= record_no AND record_no < span.stop)"
        )
    return elements.selectExpr(
        "*", f"{with_pushdown_barrier(members_expr)} AS _members"
    )


def _get_json_field(key: str) -> Json:
    return Json(f"_members.{quote_identifier(key)}")


def _find_most_prefixed_column(columns: Iterable[str], name: str) -> str | None:
    return max(
        (column for column in columns if column.lower().lstrip("_") == name),
        key=len,
        default=None,
    )


def _resolve_internal_columns(validated: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the actual names of library-added columns in the output of ``validate_records``."""
    return [_find_most_prefixed_column(validated.columns, name) for name in names]


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the valid records with their source page and position."""
    validation_columns = _resolve_internal_columns(validated, _VALIDATION_COLUMNS)
    return validated.filter(f"{validation_columns[0]} IS NULL").drop(
        *validation_columns
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid elements with their validation errors."""
    names = *_SOURCE_COLUMNS, *_VALIDATION_COLUMNS
    return (
        validated.select(*_resolve_internal_columns(validated, names))
        .toDF(*names)
        .filter("reason IS NOT NULL")
    )


def arrivals(
    validated: DataFrame, schema: RecordSchema = STUDENT_RECORD, by_offset: bool = False
) -> DataFrame:
    """Wrap valid records as arrivals. With ``by_offset``, duplicates on a load's overlapping pages share a position."""
    load_id, page_offset, fetch_id, record_no = map(schema.added, _SOURCE_COLUMNS)
    load_pos = f"{load_id}, {page_offset} + {record_no}, NULL, NULL"
    page_pos = f"NULL, NULL, {fetch_id}, {record_no}"
    return _pack_records(
        get_valid_records(validated),
        schema,
        fetch_id,
        schema.stamps[0],
        load_pos if by_offset else page_pos,
    )


def as_arrivals(
    existing: DataFrame, schema: RecordSchema = STUDENT_RECORD, numbered: bool = False
) -> DataFrame:
    """Wrap table rows as arrivals that sort before any fetched page. Positions are assigned only if ``numbered``."""
    row_id = "monotonically_increasing_id()" if numbered else "NULL"
    return _pack_records(
        existing,
        schema,
        "BIGINT(NULL)",
        "TIMESTAMP(NULL)",
        f"NULL, NULL, {row_id}, NULL",
    )


def _pack_records(
    df: DataFrame, schema: RecordSchema, fetch_id: str, fetched_at: str, position: str
) -> DataFrame:
    input_columns = {column.lower() for column in df.columns}
    cast_exprs = {
        column: f"CAST({quote_identifier(column) if column.lower() in input_columns else 'NULL'} AS {sql_type})"
        for column, sql_type in schema.column_types.items()
    }
    return df.selectExpr(
        f"{cast_exprs[schema.key]} AS key",
        f"named_struct({listed(f'{literal(column)}, {expr}' for column, expr in cast_exprs.items())}) AS record",
        f"{fetch_id} AS fetch_id",
        f"{fetched_at} AS fetched_at",
        f"CAST(struct({position}) AS {_POSITION_TYPE}) AS place",
    )


def upsert(existing: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert the latest arrival for each key into the existing arrivals, replacing matching rows in full.

    Arrivals with a null key are always inserted. Existing rows only go through an anti-join on the key, so a small
    load does not shuffle a large table. Null-key rows bypass the join, which would send them all to a single task.
    """
    unmatched = existing.filter("key IS NOT NULL").join(
        arriving.select("key").distinct(), "key", "left_anti"
    )
    return (
        last_arrivals(arriving)
        .unionByName(unmatched)
        .unionByName(existing.filter("key IS NULL"))
    )


def last_arrivals(arriving: DataFrame) -> DataFrame:
    """Return the latest arrival for each key. Null-key arrivals are deduplicated by source position instead."""
    return latest(arriving, ["key", "IF(key IS NULL, place, NULL)"], ARRIVAL_ORDER)


def build_change_log(
    existing: DataFrame, arriving: DataFrame, schema: RecordSchema = STUDENT_RECORD
) -> DataFrame:
    """Return the effect an upsert would have on each key: 'inserted', 'changed' (with the columns) or 'unchanged'.

    The ``old`` and ``new`` structs hold the existing and latest incoming values. Load timestamps are not compared.
    """
    latest_expr = f"max(struct({listed(ARRIVAL_ORDER)}, fetch_id, record))"
    latest_by_key = summarize(
        arriving.filter("key IS NOT NULL"),
        ["key"],
        arrivals="count(1)",
        winner=latest_expr,
    )
    changed_columns = listed(
        f"IF(old.{quote_identifier(column)} <=> winner.record.{quote_identifier(column)}, NULL, {literal(column)})"
        for column in sorted(schema.fields)
    )
    output_exprs = {
        "arrivals": "arrivals",
        "fetch_id": "winner.fetch_id",
        "effect": "CASE WHEN old IS NULL THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'changed' END",
        "changed_columns": "nullif(differing, '')",
        "old": "old",
        "new": "winner.record",
    }
    return (
        latest_by_key.join(
            as_arrivals(existing, schema).selectExpr("key", "record AS old"),
            "key",
            "left",
        )
        .selectExpr(
            "*",
            f"IF(old IS NULL, NULL, concat_ws(',', {changed_columns})) AS differing",
        )
        .selectExpr("key", *output_exprs.values())
        .toDF(schema.key, *map(schema.added, output_exprs))
    )
