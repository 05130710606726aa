-- The rows of all eleven panels, without slicers, in one table.
-- uses: portfolio_kpis, lifecycle_waterfall, volume_by_year, volume_by_quarter, status_analysis
-- uses: risk_segment_cards, fico_bands, geographic_risk, vintage_era_cards, vintage_curve
-- uses: borrower_risk_profile
SELECT 'portfolio_kpis' AS panel, '' AS key_1, '' AS key_2, total_loans AS loans, total_funded::DOUBLE AS amount,
    default_rate, avg_fico
FROM portfolio_kpis
UNION ALL SELECT 'lifecycle_waterfall', stage_no::VARCHAR, '', NULL, amount_m, NULL, NULL FROM lifecycle_waterfall
UNION ALL SELECT 'volume_by_year', calendar_year::VARCHAR, '', loan_count, funded, default_rate, NULL FROM volume_by_year
UNION ALL SELECT 'volume_by_quarter', year_quarter_label, '', loan_count, funded, default_rate, NULL FROM volume_by_quarter
UNION ALL SELECT 'status_analysis', status_name, '', loans, funded_m, NULL, avg_fico FROM status_analysis
UNION ALL SELECT 'risk_segment_cards', risk_segment, '', loans, NULL, default_rate, avg_fico FROM risk_segment_cards
UNION ALL SELECT 'fico_bands', fico_band::VARCHAR, '', loans, NULL, default_rate, NULL FROM fico_bands
UNION ALL SELECT 'geographic_risk', state_code, '', loans, funded_m, default_rate, avg_fico FROM geographic_risk
UNION ALL SELECT 'vintage_era_cards', vintage_era, '', loans, NULL, default_rate, avg_fico FROM vintage_era_cards
UNION ALL SELECT 'vintage_curve', vintage_year::VARCHAR, '', loans, funded_m, default_rate, NULL FROM vintage_curve
UNION ALL SELECT 'borrower_risk_profile', purpose_name, home_ownership, loans, NULL, default_rate, avg_fico
FROM borrower_risk_profile
