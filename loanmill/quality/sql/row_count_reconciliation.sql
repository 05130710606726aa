-- uses: ranked_deliveries, current_loans
SELECT delivery._source_file, count(*) AS bronze_rows, count(*) FILTER (id IS NULL) AS null_id_rows,
    count(id) FILTER (loan_id IS NULL) AS superseded_rows,
    count(*) FILTER (NOT is_dq_passed) AS rejected_rows, count(*) FILTER (is_dq_passed) AS passed_rows
FROM ranked_deliveries AS delivery LEFT JOIN current_loans USING (precedence)
GROUP BY ALL
