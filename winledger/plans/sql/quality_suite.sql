-- uses: quality_suite_staging, quality_suite_marts, check_group_counts
WITH team_list AS (
    SELECT unnest([
        count(*) - count(team_id), count(*) - count(team_name), count(*) - count(abbreviation),
        count(*) - count(league), count(*) - count(division),
        len([n FOR n IN map_values(histogram(team_id)) IF n > 1]),
        len([n FOR n IN map_values(histogram(team_name)) IF n > 1]),
        len([n FOR n IN map_values(histogram(abbreviation)) IF n > 1]),
        count(DISTINCT league) FILTER (league NOT IN ('AL', 'NL')),
        count(DISTINCT division) FILTER (division NOT IN ('East', 'Central', 'West')),
        (count(*) <> 30)::BIGINT,
        (SELECT count(*) FROM check_group_counts WHERE scope = 'league' AND outcome <> 'ok')
    ]) AS failures
    FROM dim_teams
),
outcomes AS (
    SELECT model, failures AS found FROM quality_suite_staging
    UNION ALL SELECT model, failures FROM quality_suite_marts
    UNION ALL SELECT 'dim_teams', failures FROM team_list
)
SELECT model, count(*) AS checks, count(*) FILTER (found > 0) AS failed_checks, sum(found)::BIGINT AS failures,
       max(found) = 0 AS passed
FROM outcomes
GROUP BY model
