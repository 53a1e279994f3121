-- uses: numbered_months
WITH lagged AS (
    SELECT *, [by_month[(premium_month - to_months(k::INT))::DATE] FOR k IN range(1, 13)] AS lags
    FROM numbered_months
    JOIN (
        SELECT product_code, zone_united, map(list(premium_month), list(premium)) AS by_month
        FROM numbered_months GROUP BY ALL
    ) USING (product_code, zone_united)
)
SELECT product_code, zone_united, premium_month, premium,
    quarter(premium_month)::INT AS quarter_no, month(premium_month)::INT AS month_no,
    year(premium_month)::INT AS year_no, t::INT AS time_index,
    lags[1] AS lag1, lags[2] AS lag2, lags[3] AS lag3, lags[4] AS lag4, lags[5] AS lag5,
    lags[6] AS lag6, lags[7] AS lag7, lags[8] AS lag8, lags[9] AS lag9, lags[10] AS lag10,
    lags[11] AS lag11, lags[12] AS lag12,
    (premium - lag(premium) OVER (PARTITION BY product_code, zone_united ORDER BY t))::DECIMAL(28,
    2)
        AS difference,
    CASE WHEN y > 0 THEN ln(y) END AS log_premium,
    CASE WHEN list_count(lags) < 12 THEN NULL WHEN premium_month < DATE '2022-01-01' THEN 'train'
        ELSE 'test' END AS split
FROM lagged
