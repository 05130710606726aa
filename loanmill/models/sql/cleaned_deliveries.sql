-- Every Bronze row with its numbers, months and text read.
-- uses: ranked_deliveries
WITH bare AS (
    SELECT * REPLACE (
            replace(int_rate, '%', '') AS int_rate,
            replace(revol_util, '%', '') AS revol_util,
            replace(all_util, '%', '') AS all_util),
        replace(term, ' months', '') AS term_months, out_prncp AS outstanding_principal,
        issue_d AS issue_date, earliest_cr_line AS earliest_cr_line_date, last_pymnt_d AS last_payment_date
    FROM ranked_deliveries
), converted AS (
    SELECT id AS loan_id, member_id, emp_length, loan_status, _source_file, _loaded_at, precedence,
        TRY_CAST(round(TRY_CAST(regexp_extract(COLUMNS([
            'loan_amnt', 'funded_amnt', 'funded_amnt_inv', 'term_months', 'int_rate', 'installment',
            'annual_inc', 'dti', 'delinq_2yrs', 'fico_range_low', 'fico_range_high', 'inq_last_6mths',
            'open_acc', 'pub_rec', 'revol_bal', 'revol_util', 'total_acc', 'outstanding_principal',
            'total_pymnt', 'recoveries', 'tot_coll_amt', 'all_util', 'inq_fi', 'avg_cur_bal',
            'bc_open_to_buy', 'chargeoff_within_12_mths', 'delinq_amnt', 'mort_acc',
            'pub_rec_bankruptcies', 'tot_hi_cred_lim', 'total_bc_limit'
        ]), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38, 18))) AS DECIMAL(18, 0))::BIGINT,
        try_strptime(regexp_extract(
            regexp_replace(COLUMNS('_date$'), '-0000$', ''), '^[A-Za-z]{3}-\d{4}$'), '%b-%Y')::DATE,
        upper(trim(COLUMNS(['grade', 'sub_grade', 'zip_code', 'addr_state', 'hardship_flag',
            'debt_settlement_flag']), ' ')),
        list_aggregate(list_transform(
            string_split(lower(trim(COLUMNS(['home_ownership', 'verification_status', 'purpose',
                'application_type']), ' ')), ' '),
            lambda word: upper(word[1]) || word[2:]), 'string_agg', ' '),
        nullif(trim(emp_title, ' '), '') AS emp_title,
        nullif(trim(title, ' '), '') AS title
    FROM bare
)
SELECT * EXCLUDE (emp_length, dti, tot_coll_amt, delinq_amnt, mort_acc, pub_rec_bankruptcies),
    ifnull(emp_length, 'Unknown') AS emp_length,
    ifnull(COLUMNS(['dti', 'tot_coll_amt', 'delinq_amnt', 'mort_acc', 'pub_rec_bankruptcies']), 0)
FROM converted
