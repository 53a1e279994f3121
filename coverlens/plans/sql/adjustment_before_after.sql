WITH adjustments AS (
    SELECT DISTINCT product_code, valid_from AS adjustment_date,
        valid_from - INTERVAL 12 MONTH AS first_day, valid_from + INTERVAL 12 MONTH AS past_end
    FROM tariff_versions WHERE product_code IS NOT NULL
    QUALIFY valid_from > min(valid_from) OVER (PARTITION BY product_code)
), billed AS (
    SELECT a.product_code, adjustment_date,
        coalesce(sum(net_amount) FILTER (period_start < adjustment_date), 0)::DECIMAL(28, 2)
            AS premium_before,
        coalesce(sum(net_amount) FILTER (period_start >= adjustment_date), 0)::DECIMAL(28, 2)
            AS premium_after,
        count(DISTINCT contract_id) FILTER (period_start < adjustment_date) AS contracts_before,
        count(DISTINCT contract_id) FILTER (period_start >= adjustment_date) AS contracts_after
    FROM adjustments a
    LEFT JOIN ledger l ON l.product_code = a.product_code AND line_kind = 'P'
        AND period_start >= first_day AND period_start < past_end
    GROUP BY ALL
), noticed AS (
    SELECT a.product_code, adjustment_date,
        count(*) FILTER (notice_date < adjustment_date) AS notices_before,
        count(*) FILTER (notice_date >= adjustment_date) AS notices_after
    FROM adjustments a
    LEFT JOIN policies c ON c.product_code = a.product_code
        AND notice_date >= first_day AND notice_date < past_end
    GROUP BY ALL
)
SELECT *, premium_after::DOUBLE / nullif(premium_before, 0)::DOUBLE - 1 AS premium_growth
FROM billed JOIN noticed USING (product_code, adjustment_date)
