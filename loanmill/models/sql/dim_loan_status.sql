-- uses: clean_loans
SELECT DISTINCT loan_status AS status_name, performance_category, outcome = 'active' AS is_active,
    outcome = 'default' AS is_defaulted, delinquency_stage, loss_severity_bucket, ifrs9_stage
FROM clean_loans
JOIN (VALUES
    (0, 'No Loss', 'Stage 1 - Performing'),
    (1, 'Potential Loss', 'Stage 2 - Watch List'),
    (2, 'Potential Loss', 'Stage 2 - Watch List'),
    (3, 'Probable Loss', 'Stage 2 - Significant Increase'),
    (4, 'Confirmed Loss', 'Stage 3 - Credit Impaired')
) AS stages(delinquency_stage, loss_severity_bucket, ifrs9_stage) USING (delinquency_stage)
