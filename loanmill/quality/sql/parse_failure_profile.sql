-- One extra row of weight 0 keeps every column listed when the table is empty.
WITH cells AS (
    SELECT column_name, raw_text, weight
    FROM (SELECT *, 1 AS weight FROM loans_raw UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
        loan_amnt, funded_amnt, funded_amnt_inv, term, int_rate, installment, annual_inc, issue_d, dti,
        delinq_2yrs, earliest_cr_line, fico_range_low, fico_range_high, inq_last_6mths, open_acc, pub_rec,
        revol_bal, revol_util, total_acc, out_prncp, total_pymnt, recoveries, tot_coll_amt, all_util,
        inq_fi, avg_cur_bal, bc_open_to_buy, chargeoff_within_12_mths, delinq_amnt, mort_acc,
        pub_rec_bankruptcies, tot_hi_cred_lim, total_bc_limit))
), judged AS (
    SELECT column_name, raw_text, n,
        CASE WHEN column_name = 'term' THEN replace(raw_text, ' months', '')
            WHEN column_name IN ('int_rate', 'revol_util', 'all_util') THEN replace(raw_text, '%', '')
            ELSE raw_text END AS bare,
        CASE WHEN raw_text IS NULL THEN NULL
            WHEN column_name IN ('issue_d', 'earliest_cr_line') THEN bare SIMILAR TO '[A-Za-z]{3}-\d{4}'
                AND bare NOT LIKE '%0000' AND try_strptime(bare, '%b-%Y') IS NOT NULL
            ELSE bare SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                AND TRY_CAST(round(TRY_CAST(bare AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) IS NOT NULL
        END AS converts
    FROM (SELECT column_name, raw_text, sum(weight) AS n FROM cells GROUP BY ALL)
)
SELECT column_name, sum(if(converts IS NULL, n, 0))::BIGINT AS missing,
    sum(if(converts, n, 0))::BIGINT AS parsed, sum(if(NOT converts, n, 0))::BIGINT AS unparsable,
    first(raw_text ORDER BY n DESC, raw_text) FILTER (NOT converts) AS top_bad_value
FROM judged
GROUP BY column_name
