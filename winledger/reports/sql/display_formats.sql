-- uses: dollars_per_war_qualified
SELECT
    player_id, team, season,
    MAP {'batter': 'Batter', 'pitcher': 'Pitcher', 'two_way': 'Two-Way'}[player_type] AS type_label,
    ['Replacement or Worse', 'Scrub', 'Role Player', 'Solid Starter', 'Good Player', 'All-Star', 'Superstar',
     'MVP Level'][2 + floor(least(greatest(total_war, -1), 6))::INT] AS tier_label,
    printf('$%.2fM', salary / 1e6) AS salary_text,
    printf('$%.1fM', value_above_market / 1e6) AS surplus_text,
    '$' || if(signbit(dollars_per_war), '-', '')
        || format('{:,}', printf('%.0f', abs(dollars_per_war))::BIGINT) AS cost_text,
    printf('%.1f', total_war) AS war_text,
    printf('%.0f', wrc_plus) AS wrc_plus_text,
    printf('%.2f', era) AS era_text,
    printf('%.2f', fip) AS fip_text
FROM dollars_per_war_qualified
