-- uses: team_shares, team_seasons
WITH corrected AS (
    SELECT team, season, count(*) AS players,
           sum(pay::DECIMAL(38, 6))::DOUBLE AS paid,
           sum(round_even(allocated_war * 1e6, 0)) / 1e6 AS won
    FROM team_shares
    WHERE qualified
    GROUP BY ALL
), compared AS (
    SELECT team, season, players, paid AS total_salary, won AS total_war,
           if(paid > 0, won / (paid / 1e6), NULL) AS war_per_million,
           team_seasons.war_per_million AS mart_war_per_million
    FROM corrected JOIN team_seasons USING (team, season)
)
SELECT *,
       rank() OVER (PARTITION BY season ORDER BY war_per_million DESC NULLS LAST) AS efficiency_rank,
       rank() OVER (PARTITION BY season ORDER BY mart_war_per_million DESC NULLS LAST) AS mart_rank,
       mart_rank - efficiency_rank AS places_gained
FROM compared
