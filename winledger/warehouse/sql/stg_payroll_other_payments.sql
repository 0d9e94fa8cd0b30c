-- uses: staged_payments
SELECT
    team, season, payment_type, payment_description, amount,
    len(later)::INTEGER AS future_years,
    [e.amount FOR e IN later IF e.year = (season + 1)::VARCHAR][1] AS next_amount,
    source_file
FROM staged_payments
