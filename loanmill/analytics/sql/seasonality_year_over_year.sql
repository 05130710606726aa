-- uses: fct_loans, dim_date
WITH months AS (
    SELECT date_key, season, count(*) AS loans, sum(funded_amnt)::BIGINT AS funded,
        sum(is_default) / count(*) AS default_rate
    FROM fct_loans JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT this.*, this.funded / sum(this.funded) OVER (PARTITION BY year(this.date_key)) AS share_of_year,
    earlier.funded AS funded_prior_year, this.funded / earlier.funded AS ratio_to_prior_year
FROM months AS this LEFT JOIN months AS earlier ON earlier.date_key + INTERVAL 12 MONTH = this.date_key
