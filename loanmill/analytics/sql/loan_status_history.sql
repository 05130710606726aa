-- uses: loan_versions
SELECT id AS loan_id, min(_loaded_at) AS valid_from,
    lead(min(_loaded_at)) OVER (PARTITION BY id ORDER BY min(_loaded_at)) AS valid_to,
    loan_status, valid_to IS NULL AS is_current, count(*) AS versions
FROM (
    SELECT *, version_no - row_number() OVER (PARTITION BY id, loan_status ORDER BY version_no) AS island
    FROM loan_versions)
GROUP BY id, loan_status, island
