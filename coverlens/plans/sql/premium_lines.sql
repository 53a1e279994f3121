-- The premium lines with their month, their zones and whether they are health cover.
-- uses: ledger_ages
SELECT *, date_trunc('month', period_start)::DATE AS premium_month,
    zone_model || '/' || zone_code AS model_zone,
    CASE WHEN model_zone = 'M2/1' THEN 'DE' WHEN model_zone IN ('M1/2', 'M2/3') THEN 'CAN'
        WHEN model_zone IN ('M1/1', 'M2/2') THEN 'noCAN' END AS zone_united,
    product_group IN ('100', '102') AS is_health,
    is_health AND product_code IS NOT NULL AND zone_united IS NOT NULL AND period_start IS NOT NULL
        AS in_series
FROM ledger_ages WHERE line_kind = 'P'
