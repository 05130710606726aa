-- One row per move between consecutive versions with a known status.
-- uses: loan_versions, known_statuses
SELECT id, lag(loan_status) OVER (PARTITION BY id ORDER BY version_no) AS from_status, loan_status AS to_status
FROM loan_versions SEMI JOIN known_statuses USING (loan_status)
QUALIFY from_status IS NOT NULL
