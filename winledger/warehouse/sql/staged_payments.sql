-- Staged other payments, with the JSON of later years as a list of (year, amount).
SELECT
    team, season, payment_type, description AS payment_description, amount,
    [{'year': e.key,
      'amount': if(json_type(e.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(e.value AS DOUBLE), NULL)}
     FOR e IN map_entries(try_cast(try_cast(json_text AS JSON) AS MAP(VARCHAR, JSON)))
     IF json_type(e.value) <> 'NULL'] AS later,
    source_file
FROM (SELECT *, regexp_replace(future_amounts, '(:\s*)NaN', '\1null', 'g') AS json_text FROM payroll_other_payments)
