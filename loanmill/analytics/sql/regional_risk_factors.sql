-- uses: clean_loans, dim_geography
SELECT attribute, level, count(DISTINCT state_code) AS states, count(*) AS loans,
    sum(is_default)::BIGINT AS defaults, fsum(grade_rate) AS expected_defaults,
    defaults / nullif(expected_defaults, 0) AS actual_to_expected
FROM (
    SELECT dim_geography.*, is_default, avg(is_default) OVER (PARTITION BY grade) AS grade_rate
    FROM clean_loans JOIN dim_geography ON state_code = addr_state
) UNPIVOT (level FOR attribute IN (
    market_size_tier, regulatory_environment, cost_of_living_tier, geographic_risk_zone))
GROUP BY attribute, level
