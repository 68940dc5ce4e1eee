-- Result positions 601 to 27400 with whether the ordinals ledger holds them.
WITH done AS (
    SELECT DISTINCT unnest(string_split(line, ',')) AS value
    FROM done_log WHERE ledger = 'ordinals' AND line <> ''
)
SELECT r.range AS ordinal, (d.value IS NOT NULL) AS done
FROM range(601, 27401) r LEFT JOIN done d ON CAST(r.range AS VARCHAR) = d.value
