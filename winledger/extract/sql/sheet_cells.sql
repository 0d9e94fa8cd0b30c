-- Every cell of the decoded workbooks, trimmed and read as money.
SELECT
    file_path, sheet, row_no, heading, cell_text,
    regexp_replace(cell_text, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS trimmed,
    try_cast(regexp_extract(regexp_replace(cell_text, '[$,]', '', 'g'),
                            '^[\s\pZ\x0b\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ\x0b\x85]*$', 1)
             AS DOUBLE) AS numeral,
    if(isfinite(numeral), numeral, NULL) AS amount
FROM (SELECT file_path, sheet, row_no, unnest(cells, recursive := true) FROM payroll_sheet_rows)
