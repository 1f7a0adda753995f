SELECT id_ref_integracion_alumno AS student_id
FROM student_records
WHERE estado_display_name = 'ABIERTO' AND id_ref_tipo_estudio IN ('10', '12', '11')
