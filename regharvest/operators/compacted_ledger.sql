-- Each ledger's distinct non-empty values, where they first appear and how often.
WITH cells AS (
    SELECT ledger, line_no, CAST(cell_no AS INTEGER) AS cell_no, value
    FROM (
        SELECT ledger, line_no, generate_subscripts(parts, 1) AS cell_no, unnest(parts) AS value
        FROM (SELECT ledger, line_no, string_split(line, ',') AS parts FROM done_log WHERE line <> '')
    )
)
SELECT ledger, value,
    arg_min(line_no, (line_no, cell_no)) AS first_line_no,
    arg_min(cell_no, (line_no, cell_no)) AS first_cell_no,
    count(*) AS copies
FROM cells
WHERE value <> ''
GROUP BY ledger, value
