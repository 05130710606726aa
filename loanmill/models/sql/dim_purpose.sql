-- uses: clean_loans
SELECT purpose AS purpose_name, purpose_category, ifnull(risk, 'Standard Risk') AS purpose_risk_expectation,
    borrower_intent, portfolio_strategy_bucket, ifnull(ticket, 'Small Ticket') AS typical_loan_size
FROM (SELECT DISTINCT purpose, purpose_category FROM clean_loans WHERE purpose IS NOT NULL)
JOIN (VALUES
    ('Debt Related', 'Refinancing Existing Debt', 'Core Portfolio'),
    ('Major Purchase', 'Asset Acquisition', 'Growth Portfolio'),
    ('Business', 'Business Investment', 'High-Yield Portfolio'),
    ('Personal', 'Personal Consumption', 'Diversification Portfolio'),
    ('Other', 'Unclassified', 'Diversification Portfolio')
) AS categories(purpose_category, borrower_intent, portfolio_strategy_bucket) USING (purpose_category)
LEFT JOIN (VALUES
    ('Debt_consolidation', 'Medium Risk', 'Large Ticket'),
    ('Credit_card', 'Medium Risk', 'Medium Ticket'),
    ('Home_improvement', 'Low-Medium Risk', 'Large Ticket'),
    ('Major_purchase', 'Low-Medium Risk', 'Medium Ticket'),
    ('Car', NULL, 'Medium Ticket'),
    ('Small_business', 'High Risk', 'Large Ticket'),
    ('Vacation', 'Discretionary Risk', NULL),
    ('Wedding', 'Discretionary Risk', NULL)
) AS purposes(purpose, risk, ticket) USING (purpose)
