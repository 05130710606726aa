-- uses: warehouse_build, stg_loans_rejected, mart_vintage_performance, mart_slicer_totals
SELECT layer, upper(layer || '.' || model) AS table_name, row_count AS rows_loaded,
    if(model = 'stg_loans', (SELECT count(*) FROM stg_loans_rejected), 0) AS rows_rejected, 'SUCCESS' AS status
FROM (
    SELECT layer, table_name AS model, row_count FROM warehouse_build
    UNION ALL SELECT 'GOLD', 'mart_vintage_performance', count(*) FROM mart_vintage_performance
    UNION ALL SELECT 'GOLD', 'mart_slicer_totals', count(*) FROM mart_slicer_totals)
