-- uses: player_seasons
WITH paid AS (SELECT * FROM player_seasons WHERE salary > 0)
SELECT was.contract_status AS earlier_status,
       ['replacement_or_worse', 'scrub', 'role_player', 'solid_starter', 'good_player', 'all_star', 'superstar',
        'mvp_level'][2 + floor(least(greatest(was.total_war, -1), 6))::INT] AS earlier_tier,
       count(*) AS players,
       avg(was.salary) AS mean_earlier_salary,
       avg(now.salary - was.salary) AS mean_raise,
       geomean(now.salary / was.salary) AS typical_factor,
       count(*) FILTER (now.salary < was.salary) AS pay_cuts,
       count(*) FILTER (was.salary > 60e6 OR now.salary > 60e6) AS flagged_players,
       coalesce(sum(now.salary) FILTER (was.salary > 60e6 OR now.salary > 60e6), 0) AS flagged_salary
FROM paid AS was
JOIN paid AS now ON now.player_id = was.player_id AND now.season = was.season + 1
WHERE now.contract_status = 'Eligible For Arb'
GROUP BY 1, 2
