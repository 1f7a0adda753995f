SELECT make_timestamp(epoch_us(api_fetched_at))::DATE AS fetch_date, count(*) AS records
FROM student_records
GROUP BY fetch_date
