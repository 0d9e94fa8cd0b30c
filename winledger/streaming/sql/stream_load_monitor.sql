SELECT
    table_name,
    to_timestamp(floor(epoch(last_load_time) / 3600) * 3600) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (status = 'Load failed') AS failures,
    ifnull(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    ifnull(sum(error_count), 0)::BIGINT AS error_count,
    5 * failures > attempts AS alert
FROM load_log
GROUP BY table_name, hour_start
