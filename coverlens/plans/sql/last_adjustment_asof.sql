-- uses: premium_lines
SELECT entry_id, contract_id, l.product_code, premium_month, net_amount, tariff_code,
    valid_from AS last_adjustment_date,
    date_diff('month', valid_from, premium_month)::INT AS months_since
FROM premium_lines l
ASOF LEFT JOIN (
    SELECT product_code, valid_from, max(tariff_code) AS tariff_code FROM tariff_versions
    WHERE valid_from IS NOT NULL GROUP BY ALL
) v ON v.product_code = l.product_code AND premium_month >= valid_from
