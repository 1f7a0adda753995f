WITH RECURSIVE records AS (
    SELECT
        id_ref_integracion_alumno AS student_id,
        id_ref_tipo_documento_identificacion_pais AS document_type,
        nullif(
            translate(
                trim(alumno_nro_doc_identificacion, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
            ),
            ''
        ) AS document_no
    FROM student_records
    WHERE id_ref_integracion_alumno IS NOT NULL
),
links AS (
    SELECT DISTINCT one.student_id, other.student_id AS linked_id
    FROM records AS one JOIN records AS other USING (document_type, document_no)
),
reached AS (
    SELECT student_id, student_id AS linked_id FROM records
    UNION
    SELECT reached.student_id, links.linked_id FROM reached JOIN links ON links.student_id = reached.linked_id
),
people AS (SELECT student_id, min(linked_id) AS person_id FROM reached GROUP BY student_id)
SELECT DISTINCT
    student_id,
    person_id,
    count(DISTINCT student_id) OVER (PARTITION BY person_id) AS student_count,
    count(*) OVER (PARTITION BY person_id) AS record_count
FROM people JOIN records USING (student_id)
