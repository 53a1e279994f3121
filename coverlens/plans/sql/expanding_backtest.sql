-- uses: numbered_months
WITH folds AS (
    SELECT *, n - (6 - fold) * (n // 6) AS first_test
    FROM (SELECT *, unnest(range(1, 6))::INT AS fold FROM numbered_months WHERE n >= 12)
), fitted AS (
    SELECT product_code, zone_united, fold, count(*)::INT AS train_months,
        regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
    FROM folds WHERE t < first_test GROUP BY ALL
)
SELECT product_code, zone_united, fold, train_months, count(*)::INT AS test_months,
    min(premium_month) AS test_from, max(premium_month) AS test_to,
    sqrt(avg((y - intercept - slope * t) ^ 2)) AS rmse
FROM folds JOIN fitted USING (product_code, zone_united, fold)
WHERE t >= first_test AND t < first_test + n // 6
GROUP BY ALL
