SELECT count(*) AS total_records, count(DISTINCT id_ref_integracion_alumno) AS unique_students
FROM student_records
