-- uses: star_join
SELECT year_quarter_label, calendar_year, quarter(date_key)::INTEGER AS calendar_quarter,
    count(*) AS loan_count, sum(funded_amnt)::BIGINT AS funded,
    round(sum(10000 * is_default) / count(*)) / 100 AS default_rate
FROM star_join
GROUP BY ALL
