-- uses: star_join, dim_borrower
SELECT *, row_number() OVER (ORDER BY default_rate DESC, purpose_name, home_ownership)::INTEGER AS row_no FROM (
    SELECT purpose_name, home_ownership, count(*) AS loans,
        round(sum(10000 * is_default) / count(*)) / 100 AS default_rate,
        round(sum(fico_avg) / count(*))::BIGINT AS avg_fico,
        round(sum(annual_inc) / count(annual_inc))::BIGINT AS avg_income
    FROM star_join JOIN dim_borrower USING (borrower_key)
    GROUP BY ALL)
WHERE loans >= 100
