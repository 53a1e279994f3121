-- uses: numbered_months
WITH fitted AS (
    SELECT product_code, zone_united, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
    FROM numbered_months WHERE premium_month < DATE '2022-01-01' GROUP BY ALL HAVING count(*) >= 2
), sides AS (
    SELECT product_code, zone_united, slope, intercept, premium_month < DATE '2022-01-01' AS trains,
        count(*)::INT AS months, sqrt(avg((y - intercept - slope * t) ^ 2)) AS rmse,
        CASE WHEN count(DISTINCT y) > 1 THEN 1 - rmse ^ 2 / var_pop(y) END AS r2
    FROM numbered_months JOIN fitted USING (product_code, zone_united)
    GROUP BY product_code, zone_united, slope, intercept, trains
)
SELECT product_code, zone_united, a.months AS train_months, coalesce(b.months, 0) AS test_months,
    a.slope, a.intercept, a.r2 AS r2_train, a.rmse AS rmse_train, b.r2 AS r2_test,
    b.rmse AS rmse_test
FROM sides a LEFT JOIN (FROM sides WHERE NOT trains) b USING (product_code, zone_united)
WHERE a.trains
