-- The winning status per loan and load, numbered in load order.
-- uses: ranked_deliveries
SELECT id, _loaded_at, arg_max_null(loan_status, precedence) AS loan_status,
    row_number() OVER (PARTITION BY id ORDER BY _loaded_at) AS version_no
FROM ranked_deliveries WHERE id IS NOT NULL
GROUP BY id, _loaded_at
