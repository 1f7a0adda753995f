import re
from collections import Counter
from decimal import Decimal
from types import SimpleNamespace as Row

from tests.brute_force.common import (
    MICROS_PER_SECOND,
    WHITESPACE,
    group_by,
    iso_to_micros,
    member,
    micros_to_datetime,
    newest,
    ok,
    deduplicate,
    parse,
    drop_nulls,
)

RECORD_CAP = 2_000_000
FIELDS = """id id_ref_integracion_alumno id_ref_plan id_ref_version_plan id_ref_nodo id_ref_universidad
    id_ref_tipo_estudio fecha_apertura universidad_display_name centro_estudio_display_name tipo_estudio_display_name
    titulo_display_name id_ref_tipo_documento_identificacion_pais alumno_nro_doc_identificacion alumno_nombre
    alumno_apellido1 alumno_apellido2 nombre_estudio nombre_plan acronimo_universidad id_universidad
    estado_display_name tipo_situacion_display_name display_name_documento_identificacion_alumno
    display_name_nombre_alumno count_seguimientos count_anotaciones count_relacionados""".split()
COLUMNS = [*FIELDS, "created_at", "api_fetched_at"]


def to_camel_case(name):
    return re.sub("_(.)", lambda match: match[1].upper(), name)


def whole(value, truncate=False):
    if isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value.strip(WHITESPACE)):
        value = int(value.strip(WHITESPACE))
    is_in_range = isinstance(value, (int, Decimal)) and -(2**63) - 1 < value < 2**63
    if not is_in_range or not (truncate or value == int(value)):
        raise ValueError(value)
    return int(value)


def convert(column, value):
    if column.startswith("count_"):
        return 0 if value is None else max(0, whole(value, truncate=True))
    if value is None:
        return None
    if column in ("id", "id_universidad"):
        return whole(value)
    if column in FIELDS[1:7] or (
        column == "fecha_apertura" and type(value) is int and value
    ):
        return str(whole(value))
    if isinstance(value, str):
        return value
    raise ValueError(value)


def parse_page_data(page, parse_float=float):
    return (
        member(parse(page.body, parse_float), "data", list)
        if ok(page.http_status)
        else None
    )


def iter_loads(tables):
    """Yield each load's id, all its rows, the scanned pages and the unscanned page that stopped the scan, if any."""
    for load_id, rows in group_by(
        tables["record_pages"], lambda row: row.load_id
    ).items():
        pages = newest(
            rows,
            lambda row: row.page_offset,
            lambda row: (row.fetched_at, row.fetch_id),
        )
        scanned, stop_page = [], None
        for _, page in sorted(pages.items()):
            if page.page_offset >= RECORD_CAP or not parse_page_data(page):
                stop_page = page
                break
            scanned.append(page)
            if len(parse_page_data(page)) < page.page_limit:
                break
        yield load_id, rows, scanned, stop_page


def get_scanned_pages(tables):
    return [page for _, _, scanned, _ in iter_loads(tables) for page in scanned]


def parse_page_records(pages):
    for page in sorted(pages, key=lambda page: (page.fetched_at, page.fetch_id)):
        for position, (raw_with_floats, raw) in enumerate(
            zip(parse_page_data(page), parse_page_data(page, Decimal))
        ):
            record = Row(
                page=page,
                place=position,
                raw=raw_with_floats,
                bad=[] if isinstance(raw, dict) else None,
            )
            if record.bad is not None:
                for column in FIELDS:
                    try:
                        setattr(
                            record,
                            column,
                            convert(column, raw.get(to_camel_case(column))),
                        )
                    except ValueError:
                        record.bad.append(to_camel_case(column))
                record.created_at = record.api_fetched_at = page.fetched_at
                if isinstance(raw.get("import_timestamp"), str):
                    record.api_fetched_at = iso_to_micros(raw["import_timestamp"])
                elif "import_timestamp" in raw:
                    record.bad.append("import_timestamp")
            yield record


def valid(pages):
    return [record for record in parse_page_records(pages) if record.bad == []]


def values(record):
    return tuple(getattr(record, column) for column in COLUMNS)


def upsert_records(tables, pages):
    records_by_id = {}
    for record in [*tables["student_records"], *valid(pages)]:
        records_by_id[object() if record.id is None else record.id] = record
    return list(records_by_id.values())


def filter_eligible_records(records):
    return [
        r
        for r in records
        if r.estado_display_name == "ABIERTO"
        and r.id_ref_tipo_estudio in ("10", "11", "12")
    ]


def cohort(records):
    records_by_student = group_by(
        filter_eligible_records(records),
        lambda record: record.id_ref_integracion_alumno,
    )
    return {
        student: student_records
        for student, student_records in records_by_student.items()
        if student is not None
    }


def total_of(page):
    return member(member(parse(page.body), "meta"), "totalCount", int)


def scan_record_pages(tables):
    return [
        (p.load_id, p.page_offset, p.fetch_id, len(parse_page_data(p)), total_of(p))
        for p in get_scanned_pages(tables)
    ]


def conform_records(tables):
    return [
        (record.page.fetch_id, record.place, *values(record))
        for record in valid(get_scanned_pages(tables))
    ]


def quarantine_records(tables):
    for record in parse_page_records(get_scanned_pages(tables)):
        if record.bad is None:
            yield record.page.fetch_id, record.place, "not_object", None, record.raw
        elif record.bad:
            yield record.page.fetch_id, record.place, "bad_field", ",".join(
                sorted(record.bad)
            ), record.raw


def ingest_student_records(tables):
    return map(values, upsert_records(tables, get_scanned_pages(tables)))


def ingest_custom_model(tables):
    fields = """id_ref_integracion_alumno id_universidad display_name_nombre_alumno alumno_nro_doc_identificacion
        count_seguimientos""".split()
    rows_by_student = {}
    for record in parse_page_records(get_scanned_pages(tables)):
        if (
            all(hasattr(record, name) for name in fields)
            and record.id_ref_integracion_alumno is not None
        ):
            student, *other_values = (getattr(record, name) for name in fields)
            rows_by_student[student] = int(student), *other_values, record.created_at
    return rows_by_student.values()


def ingest_resume_stream(tables):
    pages = [
        page
        for page in deduplicate(tables["record_pages"], "fetch_id")
        if page.page_offset < RECORD_CAP and parse_page_data(page)
    ]
    return map(values, upsert_records(tables, pages))


def upsert_change_log(tables):
    existing_by_id = {record.id: record for record in tables["student_records"]}
    for record_id, versions in group_by(
        valid(get_scanned_pages(tables)), lambda record: record.id
    ).items():
        new, old = versions[-1], existing_by_id.get(record_id)
        changed_columns = (
            old
            and ",".join(
                sorted(c for c in FIELDS if getattr(old, c) != getattr(new, c))
            )
            or None
        )
        change_type = (
            "changed" if changed_columns else "unchanged" if old else "inserted"
        )
        if record_id is not None:
            statuses = old and old.estado_display_name, new.estado_display_name
            yield record_id, len(
                versions
            ), new.page.fetch_id, change_type, changed_columns, *statuses


def ingest_audit(tables):
    for load_id, rows, scanned, stop_page in iter_loads(tables):
        if stop_page is None:
            stop_reason = (
                "short"
                if len(parse_page_data(scanned[-1])) < scanned[-1].page_limit
                else "open"
            )
        elif stop_page.page_offset >= RECORD_CAP:
            stop_reason = "cap"
        else:
            stop_reason = (
                "empty"
                if ok(stop_page.http_status) and isinstance(parse(stop_page.body), dict)
                else "failed"
            )
        calls = len(scanned) + (
            stop_reason in ("failed", "empty") and ok(stop_page.http_status)
        )
        fetched = sum(len(parse_page_data(page)) for page in scanned)
        inserted = len(valid(scanned))
        resume_offset = (
            scanned[-1].page_offset + len(parse_page_data(scanned[-1]))
            if scanned
            else min(row.page_offset for row in rows)
        )
        elapsed_seconds = (
            max(row.fetched_at for row in rows) - min(row.fetched_at for row in rows)
        ) / MICROS_PER_SECOND
        throughput = inserted / elapsed_seconds if elapsed_seconds else None
        yield load_id, stop_reason, calls, fetched, inserted, fetched - inserted, resume_offset, throughput


def paging_overlap_audit(tables):
    for load_id, _, scanned, _ in iter_loads(tables):
        keyed_records = [record for record in valid(scanned) if record.id is not None]
        records_by_id = group_by(keyed_records, lambda record: record.id)
        overlap_count = sum(
            len({record.page.page_offset for record in group}) > 1
            for group in records_by_id.values()
        )
        totals = drop_nulls(map(total_of, scanned))
        low = min(totals, default=None)
        high = max(totals, default=None)
        if scanned:
            yield load_id, len(keyed_records), len(
                records_by_id
            ), overlap_count, low, high, overlap_count > 0 or low != high


def paging_coverage_audit(tables):
    for load_id, rows, _, _ in iter_loads(tables):
        spans = [
            (
                range(row.page_offset, row.page_offset + row.page_limit),
                ok(row.http_status),
            )
            for row in rows
        ]
        request_counts = Counter(
            offset for span in {span for span, _ in spans} for offset in span
        )
        ok_offsets = {offset for span, is_ok in spans if is_ok for offset in span}
        if request_counts:
            start = min(request_counts)
            end = max(request_counts) + 1
            count = len(request_counts)
            yield load_id, start, end, count, request_counts.total() - count, end - start - count, count - len(
                ok_offsets
            )


def page_gaps(tables):
    for load_id, rows, _, _ in iter_loads(tables):
        rows = sorted(rows, key=lambda row: (row.fetched_at, row.fetch_id))
        fetched_offsets = {
            row.page_offset + i
            for row in rows
            for i, _ in enumerate(parse_page_data(row) or [])
        }
        reasons = {
            row.page_offset: "empty" if parse_page_data(row) == [] else "failed"
            for row in rows
        }
        for total in drop_nulls(map(total_of, rows))[-1:]:
            for start in {
                min(reasons),
                *(offset + 1 for offset in fetched_offsets),
            } - fetched_offsets:
                end = min(
                    [total, *(offset for offset in fetched_offsets if offset > start)]
                )
                if start < end:
                    yield load_id, (
                        "cap"
                        if start >= RECORD_CAP
                        else reasons.get(start, "not_fetched")
                    ), start, end


def build_load_report(tables):
    loaded_tables = {
        "student_records": upsert_records(tables, get_scanned_pages(tables))
    }
    report = dict(
        zip(
            [("total_records", None), ("unique_students", None)],
            record_table_totals(loaded_tables)[0],
        )
    )
    report |= {
        ("status", status): count
        for status, count in status_distribution(loaded_tables)
    }
    return report | {
        ("load_day", day and str(day)): count
        for day, count in recent_loads(loaded_tables)
    }


def latest_load_report(tables):
    latest_load_id = max(
        tables["record_pages"], key=lambda row: (row.fetched_at, row.fetch_id)
    ).load_id
    prior_pages = [
        row for row in tables["record_pages"] if row.load_id != latest_load_id
    ]
    before = build_load_report(tables | {"record_pages": prior_pages})
    after = build_load_report(tables)
    return [
        (*metric_key, before.get(metric_key), after.get(metric_key))
        for metric_key in before | after
    ]


def record_table_totals(tables):
    records = tables["student_records"]
    return [
        (
            len(records),
            len({record.id_ref_integracion_alumno for record in records} - {None}),
        )
    ]


def status_distribution(tables):
    return Counter(
        record.estado_display_name for record in tables["student_records"]
    ).items()


def daily_loads(tables):
    timestamps = [record.api_fetched_at for record in tables["student_records"]]
    return Counter(
        None if ts is None else micros_to_datetime(ts).date() for ts in timestamps
    ).items()


def recent_loads(tables):
    return sorted(
        daily_loads(tables), key=lambda row: -row[0].toordinal() if row[0] else 0
    )[:5]


def select_cohort(tables):
    return [
        (record.id_ref_integracion_alumno,)
        for record in filter_eligible_records(tables["student_records"])
    ]


def cohort_changes_after_load(tables):
    before = cohort(tables["student_records"])
    after = cohort(upsert_records(tables, get_scanned_pages(tables)))
    for student in before.keys() ^ after.keys():
        change_type = "left" if student in before else "entered"
        yield student, change_type, len(before.get(student, [])), len(
            after.get(student, [])
        )


def link_student_identities(tables):
    records = [
        record
        for record in tables["student_records"]
        if record.id_ref_integracion_alumno is not None
    ]
    record_counts = Counter(record.id_ref_integracion_alumno for record in records)
    components = {student: {student} for student in record_counts}
    student_by_document = {}
    for record in records:
        doc_type, student = (
            record.id_ref_tipo_documento_identificacion_pais,
            record.id_ref_integracion_alumno,
        )
        doc_number = (
            (record.alumno_nro_doc_identificacion or "").strip(" ").encode().upper()
        )
        if doc_type is not None and doc_number:
            merged = (
                components[student]
                | components[
                    student_by_document.setdefault((doc_type, doc_number), student)
                ]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            student,
            min(ids),
            len(ids),
            sum(record_counts[linked_id] for linked_id in ids),
        )
        for student, ids in components.items()
    ]
