-- uses: raw_rows, duplicate_key_report
WITH general AS (
    SELECT
        table_name, count(season) AS row_count, min(season)::BIGINT AS min_season, max(season)::BIGINT AS max_season,
        count(DISTINCT season) AS distinct_seasons,
        count(raw_rows.table_name) FILTER (ifnull(trim(team, ' '), '') = '') AS null_or_blank_team,
        count(raw_rows.table_name) - count(season) AS null_season
    FROM unnest(['payroll_players', 'payroll_other_payments', 'payroll_summary', 'batting', 'pitching'])
        AS names (table_name)
    LEFT JOIN raw_rows USING (table_name)
    GROUP BY table_name
),
particular AS (
    SELECT
        'payroll_players' AS table_name,
        count(*) - count(nullif(trim(player_id, ' '), '')) AS null_or_blank_player_id,
        count(*) - count(nullif(trim(player, ' '), '')) AS null_or_blank_player_name,
        count(*) - count(salary) AS null_salary,
        count(*) FILTER (salary < 0) AS negative_salary_rows,
        count(*) FILTER (salary > 60e6) AS high_salary_rows,
        count(*) FILTER (player_id ILIKE 'sa%') AS sa_prefixed_players,
        (SELECT count(*) FROM duplicate_key_report AS d WHERE d.table_name = 'payroll_players') AS duplicate_keys
    FROM payroll_players
    UNION ALL BY NAME
    SELECT
        'payroll_summary' AS table_name,
        count(*) - count(luxury_tax_payroll_estimate) AS null_luxury_tax_payroll_estimate,
        (SELECT count(*) FROM duplicate_key_report AS d WHERE d.table_name = 'payroll_summary') AS duplicate_keys
    FROM payroll_summary
    UNION ALL BY NAME
    SELECT
        'payroll_other_payments' AS table_name,
        count(*) - count(nullif(trim(description, ' '), '')) AS null_or_blank_description
    FROM payroll_other_payments
)
FROM general UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (table_name))))
WHERE table_name LIKE 'payroll%' OR metric NOT LIKE 'null%'
UNION ALL
FROM particular UNPIVOT (metric_value FOR metric IN (COLUMNS(* EXCLUDE (table_name))))
