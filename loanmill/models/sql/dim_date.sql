-- uses: clean_loans
SELECT DISTINCT issue_date AS date_key, vintage_year AS calendar_year,
    quarter(issue_date)::INTEGER AS calendar_quarter, month(issue_date)::INTEGER AS calendar_month,
    strftime(issue_date, '%b') AS month_name, strftime(issue_date, '%d')::INTEGER AS day_of_month,
    strftime(issue_date, '%w')::INTEGER AS day_of_week, strftime(issue_date, '%a') AS day_name,
    strftime(issue_date, '%V')::INTEGER AS week_of_year,
    format('{}-Q{}', calendar_year, calendar_quarter) AS year_quarter_label,
    strftime(issue_date, '%Y-%m') AS year_month_label,
    vintage_quarter AS quarter_start_date,
    (vintage_quarter + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end_date,
    format('H{}', (calendar_quarter + 1) // 2) AS half_year,
    ['Winter', 'Spring', 'Summer', 'Fall'][calendar_month % 12 // 3 + 1] AS season,
    loan_age_months AS months_since_issue
FROM clean_loans
