-- uses: clean_loans
WITH quarters AS (
    SELECT DISTINCT vintage_quarter AS first_day, vintage_year,
        date_diff('month', vintage_quarter, DATE '2021-06-30')::INTEGER AS age
    FROM clean_loans
)
SELECT first_day AS vintage_date_key, vintage_year,
    format('Q{}', quarter(first_day)) AS vintage_quarter_label,
    format('{}-Q{}', vintage_year, quarter(first_day)) AS vintage_cohort_label,
    ['Pre-Crisis', 'Financial Crisis Era', 'Recovery Era', 'Growth Era', 'Mature Era', 'Late Cycle']
        [1 + len([cut FOR cut IN [2007, 2010, 2013, 2016, 2019] IF vintage_year >= cut])] AS vintage_era,
    ['Fresh (<1 yr)', 'Partially Seasoned (1-3 yrs)', 'Well Seasoned (3-5 yrs)', 'Fully Seasoned (5+ yrs)']
        [1 + len([cut FOR cut IN [12, 36, 60] IF age > cut])] AS seasoning_bucket,
    age AS months_on_book,
    ifnull(phase, 'Expansion Origination') AS economic_phase_at_origination,
    ['Still Maturing', 'Short-Term Matured', 'All Loans Matured']
        [1 + len([cut FOR cut IN [36, 60] IF age > cut])] AS maturity_status
FROM quarters
LEFT JOIN (VALUES
    ('Recession Origination', [2008, 2009, 2020]),
    ('Early Recovery Origination', [2010, 2011, 2021])
) AS phases(phase, phase_years) ON list_contains(phase_years, vintage_year)
