-- uses: clean_loans
SELECT DISTINCT loan_terms_key, term_months, int_rate_band, application_type,
    ifnull(term_name, format('{} months', term_months)) AS term_label,
    rate_environment,
    if(application_type = 'Joint', 'Joint Application', 'Individual Application') AS application_complexity,
    ifnull(prepayment, 'Moderate Prepay Risk') AS prepayment_expectation,
    ifnull(product_margin, band_margin) AS margin_tier,
    ifnull(duration, 'Lower Duration Risk') AS duration_risk
FROM clean_loans
JOIN (VALUES
    ('Low (<10%)', 'Low Rate Environment', 'Low Margin'),
    ('Medium (10-20%)', 'Standard Rate', 'Standard Margin'),
    ('High (20%+)', 'High Rate / Subprime', 'Low Margin')
) AS bands(int_rate_band, rate_environment, band_margin) USING (int_rate_band)
LEFT JOIN (VALUES
    (36, 'Short Term (36 months)', NULL),
    (60, 'Long Term (60 months)', 'Higher Duration Risk')
) AS terms(term_months, term_name, duration) USING (term_months)
LEFT JOIN (VALUES
    ('Low (<10%)', 36, 'Low Prepay Risk', NULL),
    ('High (20%+)', 36, NULL, 'High Margin'),
    ('High (20%+)', 60, 'High Prepay Risk', 'Highest Margin')
) AS products(int_rate_band, term_months, prepayment, product_margin) USING (int_rate_band, term_months)
WHERE loan_terms_key IS NOT NULL
