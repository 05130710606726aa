-- uses: star_join
SELECT * FROM star_join
WHERE date_key <= DATE '2019-06-01' AND grade IN ('B', 'C', 'D') AND risk_segment IN ('Prime', 'Near-Prime')
    AND us_region IN ('South', 'West') AND vintage_year BETWEEN 2014 AND 2019
    AND purpose_name IN ('Debt_consolidation', 'Credit_card')
    AND status_name IN ('Current', 'Fully Paid', 'Charged Off')
    AND term_months = 36 AND int_rate_band = 'Medium (10-20%)'
