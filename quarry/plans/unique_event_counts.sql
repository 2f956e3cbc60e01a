-- Rows, distinct ids and duplicate rows per UTC event date and type.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, event_type, count(*) AS rows,
       count(DISTINCT event_id) AS distinct_events, count(*) - count(DISTINCT event_id) AS duplicate_rows
FROM activity_events GROUP BY ALL
