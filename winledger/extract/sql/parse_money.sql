-- uses: sheet_cells
SELECT
    cell_text, count(*) AS cell_count, amount,
    CASE WHEN amount IS NOT NULL THEN 'amount'
         WHEN trimmed = '' THEN 'blank'
         WHEN regexp_full_match(trimmed, 'FREE AGENT|Pre-ARB|ARB [1-4]') THEN 'label'
         ELSE 'junk' END AS cell_kind
FROM sheet_cells
WHERE regexp_full_match(heading, 'AAV|\d{4}') AND cell_text IS NOT NULL
GROUP BY cell_text, amount, trimmed
