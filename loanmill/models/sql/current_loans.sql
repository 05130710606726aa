-- Each loan's winning delivery, judged.
-- uses: judged_deliveries
SELECT * FROM judged_deliveries
WHERE loan_id IS NOT NULL
QUALIFY precedence = max(precedence) OVER (PARTITION BY loan_id)
