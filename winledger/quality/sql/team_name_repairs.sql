WITH strangers AS (
    SELECT team, count(DISTINCT source_file) AS files, count(*) AS row_count,
           regexp_replace(trim(lower(team), ' '), ' +', ' ', 'g') AS given
    FROM (SELECT team, source_file FROM payroll_players
          UNION ALL SELECT team, source_file FROM payroll_other_payments
          UNION ALL SELECT team, source_file FROM payroll_summary)
    WHERE team NOT IN (SELECT team_name FROM dim_teams)
    GROUP BY ALL
), paired AS (
    SELECT strangers.*, team_name, listed <> given AS is_cut_short
    FROM strangers
    LEFT JOIN (SELECT team_name, regexp_replace(trim(lower(team_name), ' '), ' +', ' ', 'g') AS listed FROM dim_teams)
        ON starts_with(listed || ' ', given || ' ')
    QUALIFY rank() OVER (PARTITION BY team ORDER BY is_cut_short) = 1
)
SELECT team, files, row_count, count(team_name) AS candidates, is_cut_short,
       if(count(team_name) = 1, min(team_name), NULL) AS proposed_team
FROM paired
GROUP BY team, files, row_count, is_cut_short
