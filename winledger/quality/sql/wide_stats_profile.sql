-- uses: stats_cells
SELECT
    table_name, season, column_name, count(cell) AS value_count, count(*) - count(cell) AS null_count,
    min(cell) AS min_value, max(cell) AS max_value, sum(cell::DECIMAL(38, 6))::DOUBLE / count(cell) AS mean_value
FROM stats_cells
GROUP BY ALL
