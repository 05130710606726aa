-- The nine valid statuses with their outcome, performance category and delinquency stage.
SELECT * FROM (VALUES
    ('Current', 'active', 'Performing - Active', 0),
    ('In Grace Period', 'active', 'Early Delinquency', 1),
    ('Late (16-30 days)', 'active', 'Delinquent - 30 DPD', 2),
    ('Late (31-120 days)', 'active', 'Delinquent - 60+ DPD', 3),
    ('Fully Paid', 'paid', 'Performing - Closed', 0),
    ('Does not meet the credit policy. Status:Fully Paid', 'paid', 'Performing - Legacy', 0),
    ('Charged Off', 'default', 'Loss', 4),
    ('Default', 'default', 'Loss', 4),
    ('Does not meet the credit policy. Status:Charged Off', 'default', 'Loss', 4)
) AS statuses(loan_status, outcome, performance_category, delinquency_stage)
