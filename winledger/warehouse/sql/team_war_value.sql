-- uses: dollars_per_war_qualified
WITH rosters AS (
    SELECT
        team, season,
        sum(salary::DECIMAL(38, 6))::DOUBLE AS pay,
        sum(total_war::DECIMAL(38, 6))::DOUBLE AS wins,
        sum(batting_war::DECIMAL(38, 6))::DOUBLE AS total_batting_war,
        sum(pitching_war::DECIMAL(38, 6))::DOUBLE AS total_pitching_war,
        count(*) AS roster_size,
        histogram(player_type)::MAP(VARCHAR, BIGINT) AS types,
        histogram(contract_status)::MAP(VARCHAR, BIGINT) AS statuses,
        histogram(war_tier)::MAP(VARCHAR, BIGINT) AS tiers
    FROM dollars_per_war_qualified
    GROUP BY ALL
)
SELECT
    team, season, pay AS total_salary, wins AS total_war, total_batting_war, total_pitching_war,
    if(wins > 0, pay / wins, NULL) AS dollars_per_war,
    roster_size,
    ifnull(types['batter'], 0) AS batters,
    ifnull(types['pitcher'], 0) AS pitchers,
    ifnull(types['two_way'], 0) AS two_way_players,
    ifnull(statuses['Guaranteed'], 0) AS guaranteed_contracts,
    ifnull(statuses['Eligible For Arb'], 0) AS arb_eligible,
    ifnull(statuses['Not Yet Eligible For Arb'], 0) AS pre_arb,
    ifnull(tiers['mvp_level'], 0) AS mvp_level_players,
    ifnull(tiers['superstar'], 0) AS superstar_players,
    ifnull(tiers['all_star'], 0) AS all_star_players,
    ifnull(tiers['good_player'], 0) AS good_players,
    ifnull(tiers['solid_starter'], 0) AS solid_starters,
    ifnull(tiers['role_player'], 0) AS role_players,
    ifnull(tiers['scrub'], 0) AS scrubs,
    ifnull(tiers['replacement_or_worse'], 0) AS replacement_or_worse,
    luxury_tax_payroll_estimate, team_id, abbreviation, league, division,
    if(pay > 0, wins / (pay / 1e6), NULL) AS war_per_million,
    luxury_tax_payroll_estimate - pay AS luxury_tax_vs_salary_delta,
    rank(ORDER BY wins DESC) OVER whole_season AS total_war_rank,
    rank(ORDER BY war_per_million DESC NULLS LAST) OVER whole_season AS efficiency_rank
FROM rosters
LEFT JOIN payroll_summary USING (team, season)
LEFT JOIN dim_teams ON team_name = team
WINDOW whole_season AS (PARTITION BY season)
