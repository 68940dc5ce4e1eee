-- Packed id items whose id is no cell of an 'ids' ledger line (exact text).
WITH items AS (
    SELECT list_id, CAST(pos AS INTEGER) AS pos, company_id
    FROM (
        SELECT list_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS company_id
        FROM (SELECT list_id, string_split(company_ids, ',') AS parts FROM id_lists)
    )
),
done AS (
    SELECT DISTINCT unnest(string_split(line, ',')) AS value
    FROM done_log WHERE ledger = 'ids' AND line <> ''
)
SELECT list_id, pos, company_id FROM items
WHERE company_id NOT IN (SELECT value FROM done)
