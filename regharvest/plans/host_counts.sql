-- Distinct snapshots per lower-case URL host, with whether the host equals an
-- allowed suffix or ends with '.' and the suffix.
WITH hosts AS (
    SELECT DISTINCT capture_id,
        nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1)), '') AS host
    FROM captures
),
per_host AS (
    SELECT host, count(*) AS captures FROM hosts GROUP BY host
)
SELECT host, captures,
    coalesce(host IS NOT NULL AND EXISTS (
        SELECT 1 FROM allowed_hosts a
        WHERE per_host.host = lower(a.host_suffix) OR ends_with(per_host.host, '.' || lower(a.host_suffix))
    ), false) AS allowed
FROM per_host
