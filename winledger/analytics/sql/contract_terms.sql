WITH parsed AS (
    SELECT
        contract, aav,
        try_cast(regexp_extract(contract, '(?i)(?:^|\D)(\d{1,2}) *yr', 1) AS INTEGER) AS years,
        regexp_extract(contract, '\$(\d+(?:\.\d+)?)([MmKk])', ['digits', 'unit']) AS money,
        (try_cast(money['digits'] AS DECIMAL(24, 9))
            * if(upper(money['unit']) = 'M', 1000000, 1000))::DOUBLE AS total_value,
        total_value / nullif(years, 0) AS annual_value
    FROM payroll_players
    WHERE contract IS NOT NULL
)
SELECT
    contract, count(*) AS row_count, years, total_value, annual_value,
    count(*) FILTER (abs(aav - annual_value) > annual_value / 100) AS aav_mismatches
FROM parsed
GROUP BY contract, years, total_value, annual_value
