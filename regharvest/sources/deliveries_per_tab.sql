-- Delivered rows, distinct snapshots and repeated snapshots per tab.
WITH per_capture AS (
    SELECT tab, capture_id, count(*) AS copies FROM captures GROUP BY tab, capture_id
)
SELECT tab,
    CAST(sum(copies) AS BIGINT) AS rows,
    count(*) AS captures,
    count(*) FILTER (WHERE copies > 1) AS repeated
FROM per_capture
GROUP BY tab
