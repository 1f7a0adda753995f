WITH replies AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY call_id ORDER BY attempt, response_id)::INT AS tries,
        count(*) OVER (PARTITION BY call_id) AS logged,
        http_status IS NULL OR http_status IN (429, 500, 502, 503, 504) AS retryable
    FROM (SELECT DISTINCT * FROM service_responses)
)
SELECT
    call_id, category, student_id, tries, response_id, http_status, error_text,
    CASE WHEN http_status BETWEEN 200 AND 399 THEN 'ok' WHEN retryable THEN 'gave_up' ELSE 'http_error' END AS outcome,
    CASE WHEN http_status BETWEEN 200 AND 399 THEN body END AS payload
FROM replies
WHERE NOT retryable OR tries IN (3, logged)
QUALIFY tries = min(tries) OVER (PARTITION BY call_id)
