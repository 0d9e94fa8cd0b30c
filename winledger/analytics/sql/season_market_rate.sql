-- uses: dollars_per_war
SELECT
    season, count(dollars_per_war) AS priced_rows, avg(dollars_per_war) AS mean_rate,
    sum(salary) FILTER (total_war > 0) / sum(total_war) FILTER (total_war > 0) AS pooled_rate,
    median(dollars_per_war) AS median_rate
FROM dollars_per_war AS valuations
GROUP BY season
