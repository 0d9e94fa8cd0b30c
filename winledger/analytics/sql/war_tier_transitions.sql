-- uses: player_seasons
WITH tiers AS (
    SELECT
        player_id, season,
        ['replacement_or_worse', 'scrub', 'role_player', 'solid_starter', 'good_player', 'all_star', 'superstar',
         'mvp_level'][2 + floor(least(greatest(total_war, -1), 6))::INT] AS tier
    FROM player_seasons
)
SELECT
    now.tier AS from_tier, ifnull(later.tier, 'absent') AS to_tier, count(*) AS players,
    count(*) / sum(count(*)) OVER (PARTITION BY now.tier) AS share
FROM tiers AS now
LEFT JOIN tiers AS later ON later.player_id = now.player_id AND later.season = now.season + 1
WHERE now.season BETWEEN 2021 AND 2024
GROUP BY now.tier, later.tier
