-- uses: clean_loans
WITH tiers(aspect, tier, codes) AS (VALUES
    ('market', 'Top 10 Population', 'CA TX FL NY PA IL OH GA NC MI'),
    ('market', 'Mid-High Population', 'NJ VA WA AZ MA TN IN MO MD WI'),
    ('regulation', 'High Regulation', 'CA NY MA CT NJ IL'),
    ('regulation', 'Moderate Regulation', 'TX FL GA AZ NC TN'),
    ('cost', 'High Cost', 'CA NY MA HI DC CT NJ MD WA'),
    ('cost', 'Low Cost', 'MS AR WV AL KY OK IN IA KS')
)
SELECT addr_state AS state_code, us_region,
    ifnull(max(tier) FILTER (aspect = 'market'), 'Smaller Market') AS market_size_tier,
    ifnull(max(tier) FILTER (aspect = 'regulation'), 'Standard Regulation') AS regulatory_environment,
    ifnull(max(tier) FILTER (aspect = 'cost'), 'Medium Cost') AS cost_of_living_tier,
    MAP {'South': 'Higher Risk Zone', 'Midwest': 'Moderate Risk Zone', 'Northeast': 'Lower Risk Zone',
        'West': 'Mixed Risk Zone'}[us_region] AS geographic_risk_zone
FROM (SELECT DISTINCT addr_state, us_region FROM clean_loans)
LEFT JOIN tiers ON contains(codes, addr_state)
GROUP BY addr_state, us_region
