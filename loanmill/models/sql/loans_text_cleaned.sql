-- uses: current_loans
SELECT loan_id, member_id, grade, sub_grade, emp_title, emp_length, home_ownership, verification_status,
    loan_status, purpose, title, zip_code, addr_state, application_type, hardship_flag, debt_settlement_flag
FROM current_loans
