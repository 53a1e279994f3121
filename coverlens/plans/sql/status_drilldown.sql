-- uses: premium_lines, cancelled_premium_rank
SELECT row_number() OVER (ORDER BY premium_month NULLS LAST, entry_id) AS line_no,
    contract_id, entry_id, premium_month, status_code, net_amount,
    coalesce(sum(net_amount) OVER (PARTITION BY status_code), 0)::DECIMAL(28, 2) AS status_premium
FROM premium_lines
WHERE contract_id = (SELECT contract_id FROM cancelled_premium_rank WHERE position = 0)
