-- The star rows of each saved selection; one row of nulls if it has none.
-- uses: star_join
SELECT filter_id, star_join.*
FROM dashboard_filters
LEFT JOIN star_join ON (end_date IS NULL OR date_key <= end_date)
    AND (ifnull(len(grades), 0) = 0 OR list_contains(grades, grade))
    AND (ifnull(len(risk_segments), 0) = 0 OR list_contains(risk_segments, risk_segment))
    AND (ifnull(len(regions), 0) = 0 OR list_contains(regions, us_region))
    AND (ifnull(len(vintage_years), 0) = 0 OR list_contains(vintage_years, vintage_year))
    AND (ifnull(len(purposes), 0) = 0 OR list_contains(purposes, purpose_name))
    AND (ifnull(len(statuses), 0) = 0 OR list_contains(statuses, status_name))
    AND (ifnull(len(terms), 0) = 0 OR list_contains(terms, term_months))
    AND (ifnull(len(rate_bands), 0) = 0 OR list_contains(rate_bands, int_rate_band))
