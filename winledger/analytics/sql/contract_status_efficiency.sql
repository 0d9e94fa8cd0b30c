-- uses: dollars_per_war_qualified
WITH totals AS (
    SELECT
        season, contract_status, count(*) AS players,
        sum(salary::DECIMAL(38, 6))::DOUBLE AS pay,
        sum(total_war::DECIMAL(38, 6))::DOUBLE AS wins,
        (sum(sum(salary::DECIMAL(38, 6))) OVER (PARTITION BY season))::DOUBLE AS season_pay,
        (sum(sum(total_war::DECIMAL(38, 6))) OVER (PARTITION BY season))::DOUBLE AS season_wins,
        count(*) FILTER (total_war > 0 AND dollars_per_war < league_avg_dollars_per_war) AS bargains
    FROM dollars_per_war_qualified
    GROUP BY season, contract_status
)
SELECT
    season, contract_status, players, pay AS total_salary, wins AS total_war,
    if(wins > 0, pay / wins, NULL) AS dollars_per_war,
    if(season_pay > 0, pay / season_pay, NULL) AS salary_share,
    if(season_wins > 0, wins / season_wins, NULL) AS war_share,
    bargains
FROM totals
