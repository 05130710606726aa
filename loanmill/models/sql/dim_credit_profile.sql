-- uses: clean_loans
SELECT credit_profile_key, grade, min(sub_grade) AS sub_grade, risk_segment,
    strpos('ABCDEFG', grade)::INTEGER AS grade_rank,
    credit_tier, risk_return_profile, pricing_strategy, allocation_guidance
FROM clean_loans
JOIN (VALUES
    ('AB', 'Investment Grade', 'Competitive Pricing', 'Core Holdings (60-70%)'),
    ('CD', 'Near-Investment Grade', 'Risk-Adjusted Pricing', 'Balanced Allocation (20-30%)'),
    ('EFG', 'Speculative Grade', 'Premium Pricing', 'Opportunistic (<10%)')
) AS tiers(grades, credit_tier, pricing_strategy, allocation_guidance) ON contains(grades, grade)
JOIN (VALUES
    ('Prime', 'Low Risk - Low Return'),
    ('Near-Prime', 'Moderate Risk - Moderate Return'),
    ('Subprime', 'High Risk - High Return'),
    ('Deep-Subprime', 'Very High Risk - Very High Return')
) AS profiles(risk_segment, risk_return_profile) USING (risk_segment)
GROUP BY ALL
