-- uses: status_analysis, geographic_risk, borrower_risk_profile
SELECT 'portfolio_status_analysis.csv' AS file_name, row_no, status_name AS label_1,
    performance_category AS label_2, loans, avg_fico
FROM status_analysis
UNION ALL
SELECT 'geographic_risk_summary.csv', row_no, us_region, state_code, loans, avg_fico FROM geographic_risk
UNION ALL
SELECT 'borrower_risk_profile.csv', row_no, purpose_name, home_ownership, loans, avg_fico
FROM borrower_risk_profile
