-- uses: monthly_premium
WITH trends AS (
    SELECT product_code, zone_united, a.premium_month, a.premium,
        CASE WHEN count(*) = 13 THEN sum(
            b.premium * CASE abs(date_diff('month', a.premium_month, b.premium_month))
                WHEN 6 THEN 1 ELSE 2 END)::DOUBLE / 24 END AS trend
    FROM monthly_premium a JOIN monthly_premium b USING (product_code, zone_united)
    WHERE abs(date_diff('month', a.premium_month, b.premium_month)) <= 6
    GROUP BY ALL
), detrended AS (
    SELECT *, 'additive' AS model, premium - trend AS rest FROM trends
    UNION ALL
    SELECT *, 'multiplicative', premium / trend FROM trends
    QUALIFY min(premium) OVER (PARTITION BY product_code, zone_united) > 0
), seasons AS (
    SELECT product_code, zone_united, model, month(premium_month) AS month_no,
        CASE WHEN count(avg(rest)) OVER series < 12 THEN NULL
            WHEN model = 'additive' THEN avg(rest) - avg(avg(rest)) OVER series
            ELSE avg(rest) / avg(avg(rest)) OVER series END AS seasonal
    FROM detrended GROUP BY product_code, zone_united, model, month_no
    WINDOW series AS (PARTITION BY product_code, zone_united, model)
)
SELECT product_code, zone_united, premium_month, model, premium, trend, seasonal,
    CASE WHEN model = 'additive' THEN rest - seasonal ELSE rest / seasonal END AS residual
FROM detrended JOIN seasons USING (product_code, zone_united, model)
WHERE month_no = month(premium_month)
