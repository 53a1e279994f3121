-- The monthly series with each row's position from 0 and the length of its series.
-- uses: monthly_premium
SELECT *, premium::DOUBLE AS y, row_number() OVER (series ORDER BY premium_month) - 1 AS t,
    count(*) OVER series AS n
FROM monthly_premium
WINDOW series AS (PARTITION BY product_code, zone_united)
