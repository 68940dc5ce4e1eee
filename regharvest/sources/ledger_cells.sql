-- Every comma-separated cell of every non-empty done-ledger line.
SELECT ledger, line_no, CAST(cell_no AS INTEGER) AS cell_no, value
FROM (
    SELECT ledger, line_no, generate_subscripts(parts, 1) AS cell_no, unnest(parts) AS value
    FROM (SELECT ledger, line_no, string_split(line, ',') AS parts FROM done_log WHERE line <> '')
)
