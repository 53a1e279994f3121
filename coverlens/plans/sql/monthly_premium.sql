-- uses: premium_lines
SELECT product_code, zone_united, premium_month, count(*) AS lines,
    coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS premium
FROM premium_lines WHERE in_series AND period_start < DATE '2023-01-01'
GROUP BY ALL
