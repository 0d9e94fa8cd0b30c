WITH lines AS (
    SELECT 'batting' AS kind, idfg, season, age, war, pa::DOUBLE AS volume, 600 AS basis FROM batting WHERE pa >= 100
    UNION ALL
    SELECT 'pitching', idfg, season, age, war, ip, 180 FROM pitching WHERE ip >= 30
),
kept AS (
    SELECT DISTINCT ON (kind, idfg, season) *, war / volume * basis AS rate
    FROM lines
    WHERE age IS NOT NULL AND war IS NOT NULL
    ORDER BY kind, idfg, season, volume DESC, war DESC, age DESC
),
ages AS (
    SELECT
        now.kind, now.age, count(*) AS pairs,
        weighted_avg(later.rate - now.rate, 2 * now.volume * later.volume / (now.volume + later.volume)) AS mean_change
    FROM kept AS now
    JOIN kept AS later ON later.kind = now.kind AND later.idfg = now.idfg AND later.season = now.season + 1
    GROUP BY now.kind, now.age
)
SELECT *, sum(mean_change) OVER (PARTITION BY kind ORDER BY age) AS cumulative_change FROM ages
