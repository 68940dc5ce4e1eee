-- Distinct captures whose URL host (lower case) equals an allowed suffix or
-- ends with '.' and the suffix.
WITH distinct_captures AS (
    SELECT * FROM captures QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY loaded_at) = 1
),
hosts AS (
    SELECT *, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1)) AS host
    FROM distinct_captures
)
SELECT capture_id, visit_id, request_key, tab, page_no, url, html, captured_at, loaded_at
FROM hosts
WHERE host <> '' AND EXISTS (
    SELECT 1 FROM allowed_hosts a
    WHERE hosts.host = lower(a.host_suffix) OR ends_with(hosts.host, '.' || lower(a.host_suffix))
)
