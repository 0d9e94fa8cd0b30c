WITH pauses AS (
    SELECT *, epoch_us(last_load_time) - lag(epoch_us(last_load_time)) OVER by_time > 1800000000 AS after_pause
    FROM load_log
    WINDOW by_time AS (PARTITION BY table_name, file_name ORDER BY last_load_time)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER by_time AS episode
    FROM pauses
    WINDOW by_time AS (PARTITION BY table_name, file_name ORDER BY last_load_time)
)
SELECT
    table_name, file_name, min(last_load_time) AS first_attempt, max(last_load_time) AS last_attempt,
    count(*) AS attempts, count(*) FILTER (status = 'Load failed') AS failures,
    ifnull(max(last_load_time) FILTER (status = 'Loaded') >= max(last_load_time) FILTER (status = 'Load failed'),
           false) AS resolved
FROM numbered
GROUP BY table_name, file_name, episode
HAVING failures > 0
