-- uses: premium_lines
SELECT product_code, zone_united, premium_month, count(*) AS lines,
    coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS premium, count(*) FILTER (late) AS late_lines,
    coalesce(sum(net_amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_premium
FROM (
    SELECT *, make_timestamp(epoch_us(posted_at)) >= premium_month + INTERVAL 1 MONTH AS late
    FROM premium_lines WHERE in_series
)
GROUP BY ALL
