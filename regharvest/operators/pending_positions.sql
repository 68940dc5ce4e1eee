-- Positions 601 to 27400 not in the ordinals ledger, with their page and slot.
WITH done AS (
    SELECT DISTINCT unnest(string_split(line, ',')) AS value
    FROM done_log WHERE ledger = 'ordinals' AND line <> ''
)
SELECT r.range AS ordinal,
    CAST((r.range - 1) // 200 + 1 AS INTEGER) AS page_no,
    CAST((r.range - 1) % 200 + 1 AS INTEGER) AS slot
FROM range(601, 27401) r
WHERE CAST(r.range AS VARCHAR) NOT IN (SELECT value FROM done)
