"""Identity resolution: link student ids that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from vivabench.operators.graphs import connected_components
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join


def link_identities(records: DataFrame) -> DataFrame:
    """Return one row per student id, with its ``person_id`` and that person's student id and record counts.

    Ids that share an identity document, directly or transitively, resolve to one person, identified by the lowest
    id. Document numbers are compared ignoring leading and trailing spaces and ASCII case.
    """
    student_records = records.filter(
        "id_ref_integracion_alumno IS NOT NULL"
    ).selectExpr(
        "id",
        "id_ref_integracion_alumno AS student_id",
        "id_ref_tipo_documento_identificacion_pais AS document_type",
        f"translate(trim(alumno_nro_doc_identificacion), '{ascii_lowercase}', '{ascii_uppercase}') AS document_no",
    )
    aliases = connected_components(_link_by_shared_document(student_records)).toDF(
        "student_id", "person_id"
    )
    students = (
        summarize(student_records, ["student_id"], records="count(1)")
        .join(aliases, "student_id", "left")
        .selectExpr(
            "student_id", "coalesce(person_id, student_id) AS person_id", "records"
        )
    )
    person_counts = summarize(
        students, ["person_id"], student_count="count(1)", record_count="sum(records)"
    )
    with_counts = salted_join(
        students, person_counts, ["person_id"], spread_by=["student_id"], census=aliases
    )
    return with_counts.selectExpr(
        "student_id", "person_id", "student_count", "record_count"
    )


def _link_by_shared_document(student_records: DataFrame) -> DataFrame:
    """Build one edge per record with a shared document, so n records produce n edges instead of all pairs."""
    join_keys = ["document_type", "document_no"]
    with_document = student_records.filter(
        "document_type IS NOT NULL AND document_no <> ''"
    )
    holders = summarize(
        with_document,
        join_keys,
        first_holder="min(student_id)",
        last_holder="max(student_id)",
    )
    shared = salted_join(
        with_document,
        holders.filter("first_holder <> last_holder"),
        join_keys,
        spread_by=["id"],
    )
    return shared.selectExpr("student_id", "first_holder")
