-- uses: clean_loans, dim_vintage
SELECT vintage_date_key, month_no::INTEGER AS month_no, count(*) AS cohort_loans,
    count(*) FILTER (stop_month = month_no) AS new_defaults,
    count(*) FILTER (stop_month <= month_no) AS cumulative_defaults,
    cumulative_defaults / cohort_loans AS cumulative_default_rate
FROM (SELECT vintage_date_key, unnest(generate_series(0, months_on_book)) AS month_no FROM dim_vintage)
JOIN (
    SELECT vintage_quarter AS vintage_date_key,
        if(is_default = 1, greatest(date_diff('month', issue_date, last_payment_date), 0), NULL) AS stop_month
    FROM clean_loans
) USING (vintage_date_key)
GROUP BY vintage_date_key, month_no
