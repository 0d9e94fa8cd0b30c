-- uses: team_pay, dollars_per_war_qualified
WITH paid AS (
    SELECT
        player_id, season, sum(pay) AS salary, count(*) AS teams,
        first(team ORDER BY pay DESC, team) AS main_team,
        max(age) AS age, max(service_time) AS service_time, flatten(list(statuses)) AS statuses
    FROM team_pay
    GROUP BY ALL
),
bat AS (SELECT idfg::VARCHAR AS player_id, season, max(pa) AS pa, max(war) AS war FROM batting GROUP BY ALL),
arm AS (SELECT idfg::VARCHAR AS player_id, season, max(ip) AS ip, max(war) AS war FROM pitching GROUP BY ALL)
SELECT
    paid.* EXCLUDE (statuses),
    ifnull([s FOR s IN ['Guaranteed', 'Eligible For Arb', 'Not Yet Eligible For Arb'] IF s IN statuses][1],
           'Other') AS contract_status,
    pa, ip,
    round(ifnull(bat.war, 0) + ifnull(arm.war, 0), 6) AS total_war,
    EXISTS (FROM dollars_per_war_qualified AS q WHERE q.player_id = paid.player_id AND q.season = paid.season)
        AS qualified
FROM paid
LEFT JOIN bat USING (player_id, season)
LEFT JOIN arm USING (player_id, season)
