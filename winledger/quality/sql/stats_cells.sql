-- Every numeric cell of the two statistics tables, with its row's WAR and whether that row qualifies.
WITH bat AS (
    SELECT season, war AS row_war, pa >= 100 AS qualifies,
           COLUMNS(* EXCLUDE (idfg, season, name, team, age_rng, dol))::DOUBLE
    FROM batting
),
arm AS (
    SELECT season, war AS row_war, ip >= 30 AS qualifies,
           COLUMNS(* EXCLUDE (idfg, season, name, team, age_rng, dollars))::DOUBLE
    FROM pitching
)
SELECT 'batting' AS table_name, *
FROM bat UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (season, row_war, qualifies))))
UNION ALL
SELECT 'pitching', *
FROM arm UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (season, row_war, qualifies))))
