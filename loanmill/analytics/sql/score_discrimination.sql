-- Compares every score value with every other.
-- uses: clean_loans
WITH levels AS (
    SELECT vintage_year, score, risk, count(*) FILTER (outcome = 'default') AS bad,
        count(*) FILTER (outcome = 'paid') AS good
    FROM (
        SELECT vintage_year, outcome, unnest(['grade', 'fico_avg', 'int_rate']) AS score,
            unnest([strpos('ABCDEFG', grade), -fico_avg, int_rate]) AS risk
        FROM clean_loans WHERE outcome <> 'active')
    GROUP BY ALL
), compared AS (
    SELECT vintage_year, score, sum(other.bad) AS all_bad, sum(other.good) AS all_good,
        sum(this.bad * other.good * (1 + sign(this.risk - other.risk))) / 2 AS wins,
        sum(other.bad) FILTER (other.risk <= this.risk) / nullif(all_bad, 0)
            - sum(other.good) FILTER (other.risk <= this.risk) / nullif(all_good, 0) AS gap
    FROM levels AS this JOIN levels AS other USING (vintage_year, score)
    GROUP BY vintage_year, score, this.risk
)
SELECT vintage_year, score, max(all_bad)::BIGINT AS defaulted, max(all_good)::BIGINT AS repaid,
    sum(wins) / nullif(defaulted * repaid, 0) AS auc, max(abs(gap)) AS ks
FROM compared
GROUP BY vintage_year, score
