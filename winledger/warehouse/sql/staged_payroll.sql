-- Staged payroll rows, with the JSON of later years as a list of (year, amount, label).
WITH kept AS (
    SELECT *, regexp_replace(future_salaries, '(:\s*)NaN', '\1null', 'g') AS json_text
    FROM payroll_players
    WHERE player_id IS NULL OR NOT regexp_matches(player_id, '^ *[sS][aA]')
)
SELECT
    nullif(regexp_replace(trim(player_id, ' '), '\.0$', ''), '') AS player_id,
    player AS player_name, team, season, contract_status, contract, info AS contract_notes,
    if(regexp_full_match(service_time, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           AND isfinite(try_cast(service_time AS DOUBLE)),
       try_cast(service_time AS DOUBLE), NULL) AS service_time,
    age, salary, aav,
    [{'year': e.key,
      'amount': if(json_type(e.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(e.value AS DOUBLE), NULL),
      'label': if(json_type(e.value) = 'VARCHAR', e.value ->> '$', NULL)}
     FOR e IN map_entries(try_cast(try_cast(json_text AS JSON) AS MAP(VARCHAR, JSON)))
     IF json_type(e.value) <> 'NULL'] AS later,
    source_file,
    player_id AS raw_id, service_time AS raw_service_time, future_salaries AS raw_future_salaries
FROM kept
