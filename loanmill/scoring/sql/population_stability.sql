-- uses: clean_loans
WITH answers AS (
    UNPIVOT (
        SELECT vintage_quarter, grade, risk_segment, income_band, emp_length_bucket, purpose_category, us_region
        FROM clean_loans)
    ON COLUMNS(* EXCLUDE vintage_quarter) INTO NAME attribute VALUE answer
), counts AS (
    SELECT newer.vintage_quarter, attribute, answer,
        count(*) FILTER (answers.vintage_quarter = newer.vintage_quarter) AS own, count(*) - own AS base
    FROM (SELECT DISTINCT vintage_quarter FROM answers WHERE vintage_quarter >= DATE '2017-01-01') AS newer
    JOIN answers ON answers.vintage_quarter = newer.vintage_quarter OR answers.vintage_quarter < DATE '2017-01-01'
    GROUP BY 1, 2, 3
), shares AS (
    SELECT *, (own + 0.5)::DOUBLE / sum(own + 0.5) OVER pair AS own_share,
        (base + 0.5)::DOUBLE / sum(base + 0.5) OVER pair AS base_share
    FROM counts WINDOW pair AS (PARTITION BY vintage_quarter, attribute)
)
SELECT vintage_quarter, attribute, sum(own)::BIGINT AS loans, sum(base)::BIGINT AS base_loans,
    count(*)::INTEGER AS levels,
    if(base_loans = 0, NULL, sum((own_share - base_share) * ln(own_share / base_share))) AS psi
FROM shares GROUP BY 1, 2
