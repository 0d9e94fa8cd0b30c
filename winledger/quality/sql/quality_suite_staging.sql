-- uses: staged_rows, check_accepted_values, check_unique_combination
WITH counts AS (
    SELECT
        model,
        count(team_is_known) - count(team) AS "not_null team",
        count(team_is_known) - count(season) AS "not_null season",
        count(DISTINCT season) FILTER (season NOT BETWEEN 2021 AND 2025) AS "accepted_values season",
        count(*) FILTER (NOT team_is_known) AS "relationship team",
        if(has_players, count(team_is_known) - count(player_id), NULL) AS "not_null player_id",
        if(has_players, count(team_is_known) - count(player_name), NULL) AS "not_null player_name",
        if(model IN ('stg_batting', 'stg_pitching'),
           (SELECT count(*) FROM check_unique_combination AS u WHERE u.model = models.model), NULL)
            AS "unique player_id,season",
        if(model = 'stg_payroll_players', count(team_is_known) - count(contract_status), NULL)
            AS "not_null contract_status",
        if(model = 'stg_payroll_players',
           (SELECT count(*) FROM check_accepted_values WHERE column_name = 'contract_status'), NULL)
            AS "accepted_values contract_status"
    FROM (VALUES ('stg_payroll_players', true), ('stg_batting', true), ('stg_pitching', true),
                 ('stg_payroll_summary', false), ('stg_payroll_other_payments', false)) AS models (model, has_players)
    LEFT JOIN staged_rows USING (model)
    GROUP BY model, has_players
)
SELECT model, split_part(assertion, ' ', 1) AS rule, split_part(assertion, ' ', 2) AS column_name, failures
FROM counts UNPIVOT (failures FOR assertion IN (COLUMNS(* EXCLUDE (model))))
