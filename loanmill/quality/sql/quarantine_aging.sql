-- uses: judged_deliveries, stg_loans_rejected
WITH versions AS (
    SELECT * FROM judged_deliveries
    QUALIFY precedence = max(precedence) OVER (PARTITION BY loan_id, _loaded_at)
), histories AS (
    SELECT loan_id,
        list({'stamp': _loaded_at, 'reasons': dq_fail_reasons, 'owed': outstanding_principal}
            ORDER BY _loaded_at DESC) AS newest_first,
        coalesce(list_position(list(is_dq_passed ORDER BY _loaded_at DESC), true) - 1, count(*)) AS failed_versions
    FROM versions GROUP BY loan_id
)
SELECT loan_id, dq_fail_reasons, newest_first[failed_versions].stamp AS quarantined_since,
    (DATE '2021-06-30' - quarantined_since::DATE)::INTEGER AS days_quarantined, failed_versions,
    newest_first[failed_versions].reasons AS entry_reasons,
    newest_first[failed_versions + 1].stamp AS last_passed_at,
    newest_first[failed_versions + 1].owed AS last_good_outstanding
FROM stg_loans_rejected JOIN histories USING (loan_id)
