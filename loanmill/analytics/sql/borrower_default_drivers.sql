-- uses: fct_loans, dim_borrower
WITH matched AS (SELECT is_default, dim_borrower.* FROM fct_loans JOIN dim_borrower USING (borrower_key))
SELECT attribute, level, count(*) AS loans, sum(is_default)::BIGINT AS defaults, defaults / loans AS default_rate,
    default_rate / (SELECT nullif(sum(is_default), 0) / count(*) FROM matched) AS lift
FROM matched UNPIVOT (level FOR attribute IN (
    income_band, emp_length_bucket, borrower_trust_level, housing_stability))
GROUP BY attribute, level
