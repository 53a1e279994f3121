-- uses: premium_lines
WITH months AS (
    SELECT product_code, zone_united, premium_month, count(DISTINCT contract_id) AS contracts,
        coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS premium, avg(person_at_premium) AS mean_age,
        avg(date_diff('month', start_date, premium_month)) AS mean_policy_months
    FROM premium_lines WHERE in_series GROUP BY ALL
), cut AS (
    SELECT *, (premium * 100)::DOUBLE AS cents,
        quantile_cont(cents, [0.25, 0.5, 0.75]) OVER (PARTITION BY product_code, zone_united) AS q
    FROM months
)
SELECT * EXCLUDE (cents, q),
    CASE WHEN cents <= q[1] THEN 'XS' WHEN cents <= q[2] THEN 'S' WHEN cents <= q[3] THEN 'M'
        ELSE 'L' END AS size_class,
    avg(premium) OVER (series ROWS 11 PRECEDING) AS rolling_mean,
    avg(premium) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS prior_mean
FROM cut
WINDOW series AS (PARTITION BY product_code, zone_united ORDER BY premium_month)
QUALIFY row_number() OVER (PARTITION BY product_code, zone_united ORDER BY premium_month DESC) > 7
