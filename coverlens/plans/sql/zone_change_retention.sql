WITH lines AS (
    SELECT * FROM ledger
    JOIN (
        SELECT product_code, min(valid_from) AS switch_date FROM tariff_versions
        WHERE zone_model = 'M2' GROUP BY product_code
    ) USING (product_code)
    WHERE line_kind = 'P' AND contract_id IS NOT NULL
), covered AS (
    SELECT DISTINCT product_code, zone_code AS old_zone, switch_date, contract_id,
        EXISTS (
            SELECT 1 FROM lines later
            WHERE later.product_code = l.product_code AND later.contract_id = l.contract_id
                AND later.period_start >= later.switch_date
        ) AS stayed
    FROM lines l
    WHERE zone_model = 'M1' AND period_start < switch_date AND period_end >= switch_date - 1
)
SELECT product_code, old_zone, switch_date, count(*) AS exposed, count(*) FILTER (stayed) AS kept,
    1 - kept / exposed AS loss_rate
FROM covered GROUP BY product_code, old_zone, switch_date
