-- Every exported contract, with and without imputation, and the first cleaning rule it breaks.
-- uses: contract_features_export
WITH variants AS (
    SELECT false AS imputed, * FROM contract_features_export
    UNION ALL
    SELECT true, * REPLACE (
        coalesce(payout_days_total, trunc(avg(payout_days_total) OVER ())::INT, 0)
            AS payout_days_total,
        coalesce(payout_days_active_year, trunc(avg(payout_days_active_year) OVER ())::INT, 0)
            AS payout_days_active_year,
        coalesce(payout_total, 0) AS payout_total,
        coalesce(claimed_total, 0) AS claimed_total,
        coalesce(retained_total, 0) AS retained_total,
        coalesce(payout_active_year, 0) AS payout_active_year,
        coalesce(claimed_active_year, 0) AS claimed_active_year,
        coalesce(retained_active_year, 0) AS retained_active_year
    )
    FROM contract_features_export
), checked AS (
    SELECT *,
        CASE
            WHEN product_code IS NULL THEN 1
            WHEN premium_total IS NULL THEN 2
            WHEN NOT coalesce(
                payout_total >= 0 AND claimed_total >= 0 AND retained_total >= 0
                AND premium_total >= 0 AND payout_days_total >= 0
                AND payout_active_year >= 0 AND claimed_active_year >= 0
                AND retained_active_year >= 0 AND premium_active_year >= 0
                AND payout_days_active_year >= 0, false) THEN 3
            WHEN payout_days_total >= 300 OR payout_days_active_year >= 300 THEN 4
            WHEN claims_total >= 200 OR claims_active_year >= 100 THEN 5
            WHEN claimed_total >= 30000 OR claimed_active_year >= 20000 THEN 6
        END AS early_step
    FROM variants
)
SELECT * EXCLUDE (early_step),
    CASE
        WHEN early_step IS NOT NULL THEN early_step
        WHEN main_product_code IS NOT NULL
            AND count(*) FILTER (early_step IS NULL)
                OVER (PARTITION BY imputed, main_product_code) < 5
            THEN 7
        WHEN imputed AND (
            (claimed_total > 0 AND payout_total > claimed_total)
            OR (claimed_active_year > 0 AND payout_active_year > claimed_active_year)) THEN 8
    END AS failed_step
FROM checked
