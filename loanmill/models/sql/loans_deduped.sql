-- uses: ranked_deliveries
SELECT * EXCLUDE (last_pymnt_d, precedence)
FROM ranked_deliveries
WHERE precedence IN (SELECT max(precedence) FROM ranked_deliveries WHERE id IS NOT NULL GROUP BY id)
