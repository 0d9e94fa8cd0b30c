-- uses: team_pay
SELECT team, season, count(*) AS players, sum(pay) AS total_salary, max(pay) / sum(pay) AS top_earner_share,
       (2 * sum(place * pay) / sum(pay) - count(*) - 1) / count(*) AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY pay) AS place FROM team_pay WHERE pay > 0)
GROUP BY ALL
