WITH players AS (SELECT team, season, sum(salary) AS salaries FROM payroll_players GROUP BY ALL),
payments AS (
    SELECT
        team, season,
        sum(amount) FILTER (payment_type <> 'Other Luxury Tax Payments') AS untaxed,
        sum(amount) FILTER (payment_type = 'Other Luxury Tax Payments') AS taxed
    FROM payroll_other_payments
    GROUP BY ALL
),
estimates AS (SELECT team, season, max(luxury_tax_payroll_estimate) AS estimate FROM payroll_summary GROUP BY ALL)
SELECT
    team, season,
    ifnull(salaries, 0) AS player_salary, ifnull(untaxed, 0) AS other_payments, ifnull(taxed, 0) AS tax_payments,
    player_salary + other_payments + tax_payments AS full_payroll,
    estimate AS luxury_tax_payroll_estimate,
    estimate - full_payroll AS unexplained
FROM players
FULL JOIN payments USING (team, season)
FULL JOIN estimates USING (team, season)
