-- uses: premium_lines
WITH billed AS (
    SELECT main_product_code, premium_month, {'id': contract_id, 'line': contract_line} AS member,
        coalesce(sum(net_amount), 0) AS amount
    FROM premium_lines
    WHERE is_health AND main_product_code IS NOT NULL AND period_start < DATE '2023-01-01'
    GROUP BY ALL
), a_year_on AS (
    SELECT * REPLACE ((premium_month + INTERVAL 1 YEAR)::DATE AS premium_month) FROM billed
), compared AS (
    SELECT main_product_code, premium_month, member, a_year_on.amount AS earlier,
        billed.amount AS later
    FROM billed FULL JOIN a_year_on USING (main_product_code, premium_month, member)
)
SELECT main_product_code, premium_month,
    CASE WHEN member.id IS NULL THEN 'unassigned' WHEN earlier IS NULL THEN 'new'
        WHEN later IS NULL AND notice_date < premium_month + INTERVAL 1 MONTH THEN 'terminated'
        WHEN later IS NULL THEN 'ended' WHEN later > earlier THEN 'raised'
        WHEN later < earlier THEN 'lowered' ELSE 'unchanged' END AS cause,
    count(member.id) AS members,
    coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS premium_before,
    coalesce(sum(later), 0)::DECIMAL(28, 2) AS premium,
    (premium - premium_before)::DECIMAL(28, 2) AS premium_change
FROM compared LEFT JOIN policies ON policies.contract_id = member.id
WHERE premium_month < DATE '2023-01-01'
GROUP BY 1, 2, 3
