-- Each sheet row of a usable workbook with its cells as columns.
-- uses: sheet_cells, file_names
WITH cells AS (
    SELECT
        *,
        regexp_full_match(heading, '\d{4}') AND heading BETWEEN '2021' AND '2034'
            AND heading > season::VARCHAR AND trimmed <> '' AS is_later
    FROM sheet_cells
    JOIN file_names USING (file_path)
    WHERE status = 'ok'
)
SELECT
    file_path, sheet, row_no, team, season, source_file,
    max(cell_text) FILTER (heading = 'Player') AS player,
    max(amount) FILTER (heading = 'Age' AND NOT regexp_matches(cell_text, '[$,]')) AS age,
    max(cell_text) FILTER (heading = 'Service Time') AS service_time,
    max(cell_text) FILTER (heading = 'playerId') AS player_id,
    max(trimmed) FILTER (heading = 'Contract') AS contract,
    max(trimmed) FILTER (heading = 'Info' AND trimmed <> 'nan') AS info,
    max(trimmed) FILTER (heading = 'Description') AS description,
    max(amount) FILTER (heading = 'AAV') AS aav,
    bool_or(heading = season::VARCHAR) AS has_season,
    max(amount) FILTER (heading = season::VARCHAR) AS this_year,
    '{' || string_agg(to_json(heading) || ':' || ifnull(to_json(amount), to_json(trimmed)), ',' ORDER BY heading)
        FILTER (is_later) || '}' AS later_years,
    (count(*) FILTER (is_later))::INTEGER AS future_years,
    ifnull(sum(amount) FILTER (is_later), 0) AS future_total
FROM cells
GROUP BY file_path, sheet, row_no, team, season, source_file
