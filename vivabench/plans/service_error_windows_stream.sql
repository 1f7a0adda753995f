WITH placed AS (
    SELECT category, http_status, epoch_us(requested_at) // 900000000 - unnest([0, 1, 2, 3]) AS quarter
    FROM (SELECT DISTINCT * FROM service_responses)
)
SELECT
    category,
    make_timestamp(quarter * 900000000) AS window_start,
    count(*) AS attempts,
    count(*) FILTER (http_status IS NULL OR http_status NOT BETWEEN 200 AND 399) AS failures,
    count(*) FILTER (http_status = 429) AS throttled,
    failures / attempts AS failure_rate
FROM placed
GROUP BY category, quarter
