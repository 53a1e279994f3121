-- The class that the 1 to 19 nearest training months give each test month, under each metric.
-- uses: monthly_sales_table
WITH months AS (
    SELECT product_code, zone_united, premium_month, size_class,
        [year(premium_month), month(premium_month), mean_age, mean_policy_months, prior_mean] AS x,
        5 * row_number() OVER (
            series ORDER BY md5('42|' || product_code || '|' || zone_united || '|' || premium_month)
        ) < count(*) OVER series + 5 AS is_test
    FROM monthly_sales_table
    WHERE mean_age + mean_policy_months + prior_mean IS NOT NULL
    WINDOW series AS (PARTITION BY product_code, zone_united)
    QUALIFY count(*) OVER series >= 24
), gaps AS (
    SELECT product_code, zone_united, t.premium_month, t.size_class AS actual,
        n.premium_month AS other_month, n.size_class AS vote,
        [abs(t.x[i] - n.x[i]) FOR i IN range(1, 6)] AS gap
    FROM months t JOIN months n USING (product_code, zone_united)
    WHERE t.is_test AND NOT n.is_test
), distances AS (
    SELECT * EXCLUDE (gap), unnest(['chebyshev', 'manhattan', 'minkowski']) AS metric,
        unnest([list_max(gap), list_sum(gap), sqrt(list_dot_product(gap, gap))]) AS distance
    FROM gaps
), nearest AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_code, zone_united, premium_month, metric
        ORDER BY round(distance, 6), other_month) AS place
    FROM distances
)
SELECT product_code, zone_united, premium_month, metric, k, actual, vote AS predicted
FROM (SELECT *, unnest(range(place, 20))::INT AS k FROM nearest)
GROUP BY product_code, zone_united, premium_month, metric, k, actual, vote
QUALIFY row_number() OVER (
    PARTITION BY product_code, zone_united, premium_month, metric, k ORDER BY count(*) DESC,
    vote) = 1
