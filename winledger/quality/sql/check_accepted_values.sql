-- uses: staged_rows
SELECT model, 'season' AS column_name, season::VARCHAR AS bad_value, count(*) AS row_count
FROM staged_rows
WHERE season NOT BETWEEN 2021 AND 2025
GROUP BY ALL
UNION ALL
SELECT model, 'contract_status', contract_status, count(*)
FROM staged_rows
WHERE contract_status NOT IN
    ('Guaranteed', 'Eligible For Arb', 'Not Yet Eligible For Arb', 'No Longer On 40-Man Roster')
GROUP BY ALL
