-- uses: star_join, dim_borrower
WITH placed AS (
    SELECT is_default, unnest(map_entries(MAP {
        'portfolio_kpis': ['all'],
        'volume_by_year': [calendar_year::VARCHAR],
        'volume_by_quarter': [year_quarter_label],
        'status_analysis': [status_name],
        'risk_segment_cards': [risk_segment],
        'fico_bands': [(fico_avg // 20)::VARCHAR],
        'geographic_risk': [state_code],
        'vintage_era_cards': [vintage_era],
        'vintage_curve': [vintage_year::VARCHAR],
        'borrower_risk_profile': [home_ownership, purpose_name]
    })) AS place
    FROM star_join LEFT JOIN dim_borrower USING (borrower_key)
    WHERE date_key <= DATE '2019-12-31' AND us_region IN ('South', 'West')
), panel_rows AS (
    SELECT place.key AS panel, place.value AS labels, count(*) AS row_loans,
        round(sum(10000 * is_default) / count(*)) / 100 AS default_rate
    FROM placed WHERE place.value[1] IS NOT NULL
    GROUP BY ALL
), shown AS (
    SELECT * FROM panel_rows
    WHERE row_loans >= 100 OR panel NOT IN ('geographic_risk', 'borrower_risk_profile')
    QUALIFY panel <> 'vintage_era_cards'
        OR row_number() OVER (PARTITION BY panel ORDER BY default_rate DESC, labels) <= 5
)
SELECT panel, if(panel = 'portfolio_kpis', 1, count(labels)) AS row_count,
    ifnull(sum(row_loans), 0)::BIGINT AS loans,
    max(default_rate) FILTER (panel <> 'status_analysis') AS max_default_rate
FROM (SELECT unnest(['portfolio_kpis', 'volume_by_year', 'volume_by_quarter', 'status_analysis',
    'risk_segment_cards', 'fico_bands', 'geographic_risk', 'vintage_era_cards', 'vintage_curve',
    'borrower_risk_profile']) AS panel)
LEFT JOIN shown USING (panel)
GROUP BY panel
UNION ALL SELECT 'lifecycle_waterfall', 4, NULL, NULL
