-- uses: numbered_months
WITH centred AS (
    SELECT *, y - avg(premium) OVER series AS d FROM numbered_months
    WINDOW series AS (PARTITION BY product_code, zone_united)
    QUALIFY count(DISTINCT premium) OVER series > 1
), correlations AS (
    SELECT product_code, zone_united, a.n, (b.t - a.t)::INT AS lag_no,
        sum(a.d * b.d) / first(sum(a.d * b.d)) OVER (
            PARTITION BY product_code, zone_united ORDER BY lag_no) AS acf
    FROM centred a JOIN centred b USING (product_code, zone_united)
    WHERE b.t - a.t BETWEEN 0 AND 24
    GROUP BY product_code, zone_united, a.n, lag_no
)
SELECT product_code, zone_united, lag_no, acf,
    coalesce(1.959964 * sqrt((2 * sum(acf * acf) OVER (
        PARTITION BY product_code, zone_united ORDER BY lag_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1) / n), 0) AS band
FROM correlations
