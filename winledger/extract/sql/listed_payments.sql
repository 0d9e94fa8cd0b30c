-- The rows of the payment sheets. Numbers in the JSON may be spelled differently than by Spark.
-- uses: sheet_records
SELECT
    file_path, row_no, description, this_year AS amount, later_years AS future_amounts,
    sheet AS payment_type, team, season, source_file, future_years, future_total
FROM sheet_records
WHERE description IS NOT NULL AND sheet IN ('Other Payments', 'Other Luxury Tax Payments')
