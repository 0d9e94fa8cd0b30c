-- uses: staged_payroll
SELECT
    pay.player_id, pay.player_name, pay.team, pay.season, pay.contract_status, pay.salary, pay.aav, pay.age,
    ifnull(bat.war, 0) AS batting_war,
    ifnull(arm.war, 0) AS pitching_war,
    batting_war + pitching_war AS total_war,
    pa, wrc_plus, woba, def_runs, ip, era, fip, xfip, era_minus, fip_minus,
    ['batter', 'pitcher', 'two_way'][(bat.idfg IS NOT NULL)::INT + 2 * (arm.idfg IS NOT NULL)::INT] AS player_type,
    avg(salary / total_war) FILTER (total_war > 0) OVER (PARTITION BY pay.season) AS league_avg_dollars_per_war,
    ['replacement_or_worse', 'scrub', 'role_player', 'solid_starter', 'good_player', 'all_star', 'superstar',
     'mvp_level'][2 + floor(least(greatest(total_war, -1), 6))::INT] AS war_tier,
    if(total_war > 0, league_avg_dollars_per_war * total_war - salary, NULL) AS value_above_market,
    salary / nullif(greatest(total_war, 0), 0) AS dollars_per_war,
    aav / nullif(greatest(total_war, 0), 0) AS aav_per_war,
    total_war / nullif(greatest(pa, 0), 0) * 600 AS war_per_600_pa,
    total_war / nullif(greatest(ip, 0), 0) * 180 AS war_per_180_ip
FROM staged_payroll AS pay
LEFT JOIN batting AS bat ON bat.idfg::VARCHAR = pay.player_id AND bat.season = pay.season
LEFT JOIN pitching AS arm ON arm.idfg::VARCHAR = pay.player_id AND arm.season = pay.season
WHERE salary IS NOT NULL
