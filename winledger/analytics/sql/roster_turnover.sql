-- uses: team_shares
SELECT team, season,
       count(now.pay + was.pay) AS kept,
       count(*) - count(was.pay) AS arrived,
       count(*) - count(now.pay) AS departed,
       sum(if(was.pay IS NULL, now.pay, 0)) AS arrived_salary,
       sum(if(now.pay IS NULL, was.pay, 0)) AS departed_salary,
       sum(if(was.pay IS NULL, now.allocated_war, 0)) AS arrived_war,
       sum(if(now.pay IS NULL, was.allocated_war, 0)) AS departed_war,
       kept / count(was.pay) AS retention
FROM team_shares AS now
FULL JOIN (SELECT * REPLACE (season + 1 AS season) FROM team_shares) AS was USING (player_id, team, season)
GROUP BY 1, 2
HAVING count(now.pay) > 0 AND count(was.pay) > 0
