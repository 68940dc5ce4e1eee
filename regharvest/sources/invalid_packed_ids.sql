-- Packed id items that are empty, blank-padded, not eight digits, or a repeat
-- of a valid id earlier in the same cell.
WITH items AS (
    SELECT list_id, CAST(pos AS INTEGER) AS pos, company_id
    FROM (
        SELECT list_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS company_id
        FROM (SELECT list_id, string_split(company_ids, ',') AS parts FROM id_lists)
    )
),
ranked AS (
    SELECT *,
        regexp_full_match(company_id, '[0-9]{8}') AS valid,
        row_number() OVER (PARTITION BY list_id, company_id ORDER BY pos) AS nth
    FROM items
)
SELECT list_id, pos, company_id,
    CASE
        WHEN company_id = '' THEN 'empty'
        WHEN starts_with(company_id, ' ') OR ends_with(company_id, ' ') THEN 'blank'
        WHEN NOT valid THEN 'not_digits'
        ELSE 'repeat'
    END AS reason
FROM ranked
WHERE NOT valid OR nth > 1
