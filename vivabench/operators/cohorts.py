"""Cohort selection: the students eligible for use in tests."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from vivabench.functions.sql import array_literal
from vivabench.operators.grouping import summarize
from vivabench.operators.records import to_json_key
from vivabench.session import settings

# Matches open records of the three study types that the assistant supports.
OPEN_STUDIES = (
    "estado_display_name = 'ABIERTO' AND id_ref_tipo_estudio IN ('10', '12', '11')"
)

# The same cohort, written in the format used for configured cohort queries.
OPEN_STUDIES_QUERY = """
    SELECT "idRefIntegracionAlumno" FROM expedientes
    WHERE "estadoDisplayName" = 'ABIERTO' AND "idRefTipoEstudio" IN ('10', '12', '11')
"""


def filter_eligible_records(
    records: DataFrame, condition: str = OPEN_STUDIES
) -> DataFrame:
    """Return records that match the SQL ``condition`` and have a student id, which is added as ``student_id``."""
    eligible = records.filter(condition).filter("id_ref_integracion_alumno IS NOT NULL")
    return eligible.selectExpr("id_ref_integracion_alumno AS student_id", "*")


def cohort(records: DataFrame, condition: str = OPEN_STUDIES) -> DataFrame:
    """Return one row per student with eligible records, including the count and minimum id of those records."""
    eligible = filter_eligible_records(records, condition)
    return summarize(
        eligible, ["student_id"], record_count="count(1)", first_record_id="min(id)"
    )


def run_cohort_query(
    records: DataFrame, query: str = OPEN_STUDIES_QUERY, table_name: str = "expedientes"
) -> DataFrame:
    """Run a configured query and return its first column as ``student_id``, keeping duplicates and nulls.

    The records are exposed as ``table_name``, with every column also available in camelCase. Double quotes delimit
    identifiers, as in ANSI SQL. An invalid query raises here instead of returning an empty cohort.
    """
    spark = records.sparkSession
    aliases = [
        f"{column} AS {to_json_key(column)}"
        for column in records.columns
        if "_" in column
    ]
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": "true",
            "spark.sql.ansi.doubleQuotedIdentifiers": "true",
        },
    ):
        result = spark.sql(
            f"WITH {table_name} AS (SELECT * FROM {{records}}) SELECT * FROM ({escaped_query}\n)",
            records=records.selectExpr("*", *aliases),
        )
    renamed = result.toDF(*[f"column_{index}" for index in range(len(result.columns))])
    return renamed.selectExpr("STRING(column_0) AS student_id")


def build_configured_cohorts(
    records: DataFrame, queries: Mapping[str, str]
) -> DataFrame:
    """Return one row per student selected by any query, with ``cohorts`` mapping category to the student's row count.

    A query shared by several categories runs only once.
    """
    categories_by_query = defaultdict(list)
    for category, query in queries.items():
        categories_by_query[query].append(category)
    memberships = [
        summarize(
            run_cohort_query(records, query).dropna(),
            ["student_id"],
            cohort_rows="count(1)",
        ).selectExpr("*", f"explode({array_literal(categories)}) AS category")
        for query, categories in categories_by_query.items()
    ]
    cohorts_expr = "map_from_entries(collect_list(struct(category, cohort_rows)))"
    return summarize(
        reduce(DataFrame.union, memberships), ["student_id"], cohorts=cohorts_expr
    )


def find_cohort_changes(
    before: DataFrame, after: DataFrame, condition: str = OPEN_STUDIES
) -> DataFrame:
    """Return the students who 'entered' or 'left' the cohort between two snapshots of the record table."""
    old = filter_eligible_records(before, condition).selectExpr(
        "student_id", "true AS is_old"
    )
    new = filter_eligible_records(after, condition).selectExpr(
        "student_id", "false AS is_old"
    )
    counts = summarize(
        old.union(new),
        ["student_id"],
        records_before="count_if(is_old)",
        records_after="count_if(NOT is_old)",
    )
    return counts.filter("records_before = 0 OR records_after = 0").selectExpr(
        "student_id",
        "IF(records_before = 0, 'entered', 'left') AS movement",
        "records_before",
        "records_after",
    )
