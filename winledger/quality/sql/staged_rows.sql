-- The tested columns of the five staging views, and whether each row's team is one that it may have.
-- uses: staged_payroll
WITH all_rows AS (
    SELECT 'stg_payroll_players' AS model, player_id, player_name, team, season, contract_status FROM staged_payroll
    UNION ALL SELECT 'stg_batting', idfg::VARCHAR, name, team, season, NULL FROM batting
    UNION ALL SELECT 'stg_pitching', idfg::VARCHAR, name, team, season, NULL FROM pitching
    UNION ALL SELECT 'stg_payroll_summary', NULL, NULL, team, season, NULL FROM payroll_summary
    UNION ALL SELECT 'stg_payroll_other_payments', NULL, NULL, team, season, NULL FROM payroll_other_payments
)
SELECT
    *,
    team IS NULL OR if(model LIKE 'stg_payroll%',
                       team IN (SELECT team_name FROM dim_teams),
                       team IN (SELECT abbreviation FROM dim_teams)
                           OR team IN ('- - -', 'SFG', 'SDP', 'CHW', 'WSN', 'KCR', 'TBR', 'ATH')) AS team_is_known
FROM all_rows
