-- uses: current_loans
SELECT _source_file, reason, count(*) AS failed_loans, count(*) FILTER (is_only) AS only_reason_loans,
    file_loans, count(*) / file_loans AS failure_rate
FROM (SELECT _source_file, unnest(reasons) AS reason, len(reasons) = 1 AS is_only FROM current_loans)
JOIN (SELECT _source_file, count(*) AS file_loans FROM current_loans GROUP BY ALL) USING (_source_file)
GROUP BY _source_file, reason, file_loans
