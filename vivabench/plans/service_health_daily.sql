SELECT
    category,
    make_timestamp(epoch_us(requested_at))::DATE AS request_date,
    count(*) AS attempts,
    count(DISTINCT call_id) AS calls,
    count(DISTINCT student_id) AS students,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status IS NULL OR http_status NOT BETWEEN 200 AND 399) AS failures,
    count(*) FILTER (http_status = 429) AS throttled,
    avg(latency_ms) AS mean_latency_ms,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms
FROM (SELECT DISTINCT * FROM service_responses)
GROUP BY category, request_date
