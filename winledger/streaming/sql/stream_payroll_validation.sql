WITH judged AS (
    SELECT
        season, salary,
        CASE WHEN trim(player_id, ' ') ILIKE 'sa%' THEN 'excluded_id'
             WHEN ifnull(trim(player_id, ' '), '') IN ('', '.0') THEN 'missing_id'
             WHEN team NOT IN (SELECT team_name FROM dim_teams) THEN 'unknown_team'
             WHEN season NOT BETWEEN 2021 AND 2025 THEN 'bad_season'
             WHEN contract_status NOT IN ('Guaranteed', 'Eligible For Arb', 'Not Yet Eligible For Arb',
                                          'No Longer On 40-Man Roster') THEN 'bad_status'
             WHEN salary < 0 OR salary > 60e6 THEN 'bad_salary'
             WHEN row_number() OVER (PARTITION BY whole_row) > 1 THEN 'duplicate'
             ELSE 'accepted' END AS outcome
    FROM payroll_players AS whole_row
)
SELECT season, outcome, count(*) AS row_count, sum(salary) AS total_salary FROM judged GROUP BY ALL
