-- Every item of every packed id cell, with its 1-based position in the cell.
SELECT list_id, CAST(pos AS INTEGER) AS pos, company_id
FROM (
    SELECT list_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS company_id
    FROM (SELECT list_id, string_split(company_ids, ',') AS parts FROM id_lists)
)
