-- uses: stats_cells
WITH used AS (
    SELECT
        table_name, column_name, count(*) AS pairs,
        if(count(*) >= 30 AND count(DISTINCT cell) > 1 AND count(DISTINCT row_war) > 1, corr(cell, row_war), NULL)
            AS correlation
    FROM stats_cells
    WHERE qualifies AND cell IS NOT NULL AND row_war IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, column_name, ifnull(pairs, 0) AS pairs, correlation
FROM information_schema.columns
LEFT JOIN used USING (table_name, column_name)
WHERE table_name IN ('batting', 'pitching') AND data_type <> 'VARCHAR' AND column_name NOT IN ('idfg', 'season', 'war')
