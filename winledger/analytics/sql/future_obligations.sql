-- uses: staged_payroll, staged_payments
WITH entries AS (
    SELECT team, season, true AS is_salary, unnest(later) AS due FROM staged_payroll
    UNION ALL
    SELECT team, season, false, unnest([struct_insert(e, label := NULL) FOR e IN later]) FROM staged_payments
)
SELECT
    team, season, try_cast(due.year AS INTEGER) AS due_year, count(*) FILTER (is_salary) AS contracts,
    sum(if(is_salary, due.amount, 0)) AS player_amount,
    sum(if(is_salary, 0, due.amount)) AS other_amount,
    sum(due.amount) AS total_amount
FROM entries
WHERE due.amount IS NOT NULL AND regexp_full_match(due.year, '\d{4}') AND due_year > season
GROUP BY ALL
