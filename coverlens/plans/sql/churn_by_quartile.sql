-- uses: clean_contracts
WITH cells AS (
    UNPIVOT (
        SELECT terminated, ds_terminated,
            COLUMNS('^(insured_age|premium_active_year|claimed_total|payout_days_total)$')::DOUBLE
        FROM clean_contracts
    ) ON COLUMNS(* EXCLUDE (terminated, ds_terminated)) INTO NAME feature VALUE x
), cut AS (
    SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature) AS q FROM cells
)
SELECT feature,
    CASE WHEN x <= q[1] + 1e-7 THEN 'XS' WHEN x <= q[2] + 1e-7 THEN 'S'
        WHEN x <= q[3] + 1e-7 THEN 'M' ELSE 'L' END AS size_class,
    min(x) AS lowest, max(x) AS highest, count(*) AS contracts, avg(terminated) AS churn_rate,
    avg(ds_terminated) AS ds_churn_rate
FROM cut GROUP BY ALL
