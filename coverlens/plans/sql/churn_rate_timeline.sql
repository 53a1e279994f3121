-- uses: policy_master
WITH dated AS (
    SELECT *, unnest(['start_date', 'eff_end_date']) AS date_column,
        unnest([start_date, eff_end_date]) AS day
    FROM policy_master
)
SELECT date_column, grain, date_trunc(grain, day)::DATE AS period, count(*) AS contracts,
    avg(terminated) AS churn_rate,
    count(*) FILTER (terminated = 1 AND termination_reason IN ('10014', '10015', '10016'))
    / count(*)
        AS ds_churn_rate
FROM (SELECT *, unnest(['year', 'month']) AS grain FROM dated)
WHERE day IS NOT NULL GROUP BY ALL
