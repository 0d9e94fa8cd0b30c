-- uses: team_war_value, dim_players
WITH mart_rows AS (
    SELECT 'dollars_per_war' AS model, * FROM dollars_per_war
    UNION ALL BY NAME SELECT 'dollars_per_war_qualified' AS model, * FROM dollars_per_war_qualified
    UNION ALL BY NAME SELECT 'team_war_value' AS model, * FROM team_war_value
    UNION ALL BY NAME SELECT 'dim_players' AS model, * FROM dim_players
),
cells AS (
    FROM (
        SELECT
            model, player_id, player_name, team, contract_status, player_type, war_tier,
            COLUMNS('^(season|salary|total_salary|total_war|roster_size)$')::VARCHAR,
            to_json((player_id, season, team))::VARCHAR AS "player_id,season,team",
            to_json((team, season))::VARCHAR AS "team,season"
        FROM mart_rows
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (model))))
),
value_counts AS (SELECT model, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT model, rule, unnest(string_split(column_names, ' ')) AS column_name
    FROM (VALUES
        ('dollars_per_war', 'not_null', 'player_id player_name team season contract_status salary total_war war_tier'),
        ('dollars_per_war', 'accepted_values', 'season contract_status player_type war_tier'),
        ('dollars_per_war', 'unique', 'player_id,season,team'),
        ('dollars_per_war', 'relationship', 'team'),
        ('dollars_per_war_qualified', 'not_null', 'player_id team season salary total_war war_tier'),
        ('dollars_per_war_qualified', 'accepted_values', 'player_type war_tier'),
        ('dollars_per_war_qualified', 'unique', 'player_id,season,team'),
        ('dollars_per_war_qualified', 'relationship', 'team'),
        ('team_war_value', 'not_null', 'team season total_salary total_war roster_size'),
        ('team_war_value', 'accepted_values', 'season'),
        ('team_war_value', 'unique', 'team,season'),
        ('team_war_value', 'relationship', 'team'),
        ('dim_players', 'not_null', 'player_id player_name'),
        ('dim_players', 'accepted_values', 'player_type'),
        ('dim_players', 'unique', 'player_id')
    ) AS lists (model, rule, column_names)
),
accepted (column_name, pattern) AS (VALUES
    ('season', '202[1-5]'),
    ('contract_status', 'Guaranteed|Eligible For Arb|Not Yet Eligible For Arb|No Longer On 40-Man Roster'),
    ('player_type', 'batter|pitcher|two_way'),
    ('war_tier', 'replacement_or_worse|scrub|role_player|solid_starter|good_player|all_star|superstar|mvp_level')
)
SELECT
    model, rule, column_name,
    ifnull(sum(CASE WHEN rule = 'not_null' AND cell IS NULL THEN n
                    WHEN rule = 'unique' AND n > 1 THEN 1
                    WHEN rule = 'accepted_values' AND NOT regexp_full_match(cell, pattern) THEN 1
                    WHEN rule = 'relationship' AND cell NOT IN (SELECT team_name FROM dim_teams) THEN n
               END), 0)::BIGINT AS failures
FROM declared
LEFT JOIN value_counts USING (model, column_name)
LEFT JOIN accepted USING (column_name)
GROUP BY ALL
