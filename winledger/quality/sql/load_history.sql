SELECT *, rank() OVER (PARTITION BY table_name ORDER BY last_load_time DESC) AS recency_rank
FROM load_log
WHERE epoch_us(last_load_time) >= (SELECT epoch_us(max(last_load_time)) FROM load_log) - 86400000000
