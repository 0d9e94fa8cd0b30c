SELECT unnest(['salary', 'aav']) AS column_name, unnest(counts) AS negative_rows
FROM (SELECT [count(*) FILTER (salary < 0), count(*) FILTER (aav < 0)] AS counts FROM payroll_players)
