WITH pages AS (
    SELECT load_id, page_offset, page_limit, bool_or(http_status BETWEEN 200 AND 399) IS TRUE AS is_answered
    FROM record_pages
    GROUP BY ALL
), offsets AS (
    SELECT load_id, source_offset, count(*) AS pages, bool_or(is_answered) AS is_answered
    FROM (SELECT *, unnest(range(page_offset, page_offset + page_limit)) AS source_offset FROM pages)
    GROUP BY ALL
)
SELECT
    load_id,
    min(source_offset) AS first_offset,
    max(source_offset) + 1 AS end_offset,
    count(*) AS offsets_asked,
    (sum(pages) - count(*))::BIGINT AS asked_again,
    max(source_offset) + 1 - min(source_offset) - count(*) AS skipped,
    count(*) FILTER (NOT is_answered) AS unanswered
FROM offsets
GROUP BY load_id
