-- uses: silver_loans, stg_loans, stg_loans_rejected, mart_vintage_performance
SELECT *, failures = 0 AS passed FROM (
    SELECT 'fico_range_valid' AS test, count(*) AS rows_checked,
        count(*) FILTER (fico_range_low < 300 OR fico_range_high NOT BETWEEN fico_range_low AND 850) AS failures
    FROM stg_loans
    UNION ALL
    SELECT 'stg_loans_dq_passed', count(*), count(*) FILTER (NOT is_dq_passed) FROM stg_loans
    UNION ALL
    SELECT 'rate_between_0_and_1', count(*), count(*) FILTER (default_rate NOT BETWEEN 0 AND 1)
    FROM mart_vintage_performance
    UNION ALL
    SELECT 'row_count_reconciliation', count(*),
        (count(*) <> (SELECT count(*) FROM (FROM stg_loans UNION ALL FROM stg_loans_rejected)))::BIGINT
    FROM silver_loans)
