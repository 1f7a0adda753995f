SELECT estado_display_name AS status, count(*) AS records
FROM student_records
GROUP BY status
