"""Extract the three payroll tables from the sheet rows of payroll workbooks."""
