-- Every Bronze row with its derived columns and the rules that it breaks, as of 2021-06-30.
-- uses: cleaned_deliveries, known_statuses, known_states
WITH derived AS (
    SELECT *,
        round((fico_range_low + fico_range_high)::DECIMAL(30, 0) * 0.5)::BIGINT AS fico_avg,
        ['Deep-Subprime', 'Subprime', 'Near-Prime', 'Prime']
            [1 + len([cut FOR cut IN [600, 660, 720] IF fico_avg >= cut])] AS risk_segment,
        ['<25K', '25K-50K', '50K-75K', '75K-100K', '100K-150K', '150K+']
            [6 - len([cut FOR cut IN [25000, 50000, 75000, 100000, 150000] IF annual_inc < cut])] AS income_band,
        ['Low (<10%)', 'Medium (10-20%)', 'High (20%+)']
            [3 - len([cut FOR cut IN [10, 20] IF int_rate < cut])] AS int_rate_band,
        ['Low (<30%)', 'Moderate (30-70%)', 'High (70%+)']
            [3 - len([cut FOR cut IN [30, 70] IF revol_util < cut])] AS revol_util_band,
        (year(issue_date) - year(earliest_cr_line_date))::INTEGER AS credit_history_years,
        year(issue_date)::INTEGER AS vintage_year,
        make_date(year(issue_date), 3 * quarter(issue_date) - 2, 1) AS vintage_quarter,
        (12 * (2021 - year(issue_date)) + 6 - month(issue_date))::INTEGER AS loan_age_months,
        (outcome IS NOT DISTINCT FROM 'default')::INTEGER AS is_default,
        CASE WHEN regexp_matches(emp_length, '^(<|0 years$)') THEN '<1 year'
            WHEN emp_length SIMILAR TO '[1-9] years'
                THEN ['1-3 years', '4-6 years', '7-9 years'][(emp_length[1]::INTEGER + 2) // 3]
            WHEN emp_length = '10+ years' THEN emp_length
            ELSE 'Unknown' END AS emp_length_bucket,
        ifnull(region, 'Other') AS us_region,
        ifnull(category, 'Other') AS purpose_category
    FROM cleaned_deliveries
    LEFT JOIN known_statuses USING (loan_status)
    LEFT JOIN known_states USING (addr_state)
    LEFT JOIN (SELECT unnest(purposes) AS purpose, category FROM (VALUES
        ('Debt Related', ['Debt_consolidation', 'Credit_card']),
        ('Major Purchase', ['Home_improvement', 'Major_purchase', 'Car', 'House']),
        ('Business', ['Small_business']),
        ('Personal', ['Medical', 'Moving', 'Vacation', 'Wedding'])
    ) AS categories(category, purposes)) USING (purpose)
)
SELECT *,
    format('{}||{}||{}||{}', home_ownership, verification_status, emp_length_bucket, income_band) AS borrower_key,
    format('{}||{}', grade, risk_segment) AS credit_profile_key,
    format('{}||{}||{}', term_months, int_rate_band, application_type) AS loan_terms_key,
    ['invalid_' || rule.key FOR rule IN map_entries(MAP {
        'state': region IS NOT NULL,
        'loan_status': outcome IS NOT NULL,
        'grade': grade SIMILAR TO '[A-G]',
        'fico': fico_range_low >= 300 AND fico_range_high BETWEEN fico_range_low AND 850,
        'financials': funded_amnt BETWEEN 1 AND loan_amnt
            AND 100 * funded_amnt_inv::HUGEINT <= 101 * funded_amnt::HUGEINT,
        'loan_amount': loan_amnt BETWEEN 500 AND 50000,
        'dti': dti BETWEEN 0 AND 199,
        'int_rate': int_rate BETWEEN 0 AND 40,
        'revol_util': ifnull(revol_util, 0) BETWEEN 0 AND 150,
        'payment': total_pymnt >= 0
            AND 100 * outstanding_principal::HUGEINT BETWEEN 0 AND 101 * funded_amnt::HUGEINT,
        'credit_history': earliest_cr_line_date <= issue_date,
        'revolving_balance': revol_bal >= 0,
        'credit_accounts': pub_rec >= 0 AND open_acc BETWEEN 0 AND ifnull(total_acc, open_acc),
        'loan_date': issue_date <= DATE '2021-06-30'
    }) IF rule.value IS NOT TRUE] AS reasons,
    len(reasons) = 0 AS is_dq_passed,
    ifnull(array_to_string(reasons, ', '), '') AS dq_fail_reasons
FROM derived
