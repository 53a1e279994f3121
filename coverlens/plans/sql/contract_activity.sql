-- uses: policy_master
WITH horizons AS (
    SELECT l.contract_id, horizon,
        sum(net_amount) FILTER (line_kind = 'P')::DECIMAL(28, 2) AS premium,
        sum(net_amount) FILTER (line_kind = 'S')::DECIMAL(28, 2) AS payout,
        sum(claimed_amount)::DECIMAL(28, 2) AS claimed,
        sum(retained_amount)::DECIMAL(28, 2) AS retained,
        trunc(avg(close_date - claim_date) FILTER (line_kind = 'S'))::INT AS payout_days,
        count(*) FILTER (line_kind = 'S') AS claims
    FROM (SELECT *, unnest(['total', 'last_year', 'active_year']) AS horizon FROM ledger) l
    LEFT JOIN policy_master m USING (contract_id)
    WHERE l.contract_id IS NOT NULL AND period_start > DATE '2017-01-01'
        AND CASE horizon
            WHEN 'total' THEN true
            WHEN 'last_year' THEN period_start > DATE '2022-09-23'
            ELSE period_start > m.ref_date - INTERVAL 1 YEAR
        END
    GROUP BY ALL
)
SELECT t.contract_id,
    t.premium AS premium_total, t.payout AS payout_total, t.claimed AS claimed_total,
    t.retained AS retained_total,
    CASE WHEN t.claimed > 0 THEN t.payout::DOUBLE / t.claimed::DOUBLE ELSE 0 END
        AS payout_ratio_total,
    t.payout_days AS payout_days_total, t.claims AS claims_total,
    y.premium AS premium_last_year, y.payout AS payout_last_year, y.claimed AS claimed_last_year,
    y.retained AS retained_last_year,
    CASE WHEN y.claimed > 0 THEN y.payout::DOUBLE / y.claimed::DOUBLE ELSE 0 END
        AS payout_ratio_last_year,
    y.payout_days AS payout_days_last_year, coalesce(y.claims, 0) AS claims_last_year,
    a.premium AS premium_active_year, a.payout AS payout_active_year,
    a.claimed AS claimed_active_year, a.retained AS retained_active_year,
    a.payout_days AS payout_days_active_year, coalesce(a.claims, 0) AS claims_active_year,
    DATE '2023-09-23' AS update_date
FROM horizons t
LEFT JOIN horizons y ON y.contract_id = t.contract_id AND y.horizon = 'last_year'
LEFT JOIN horizons a ON a.contract_id = t.contract_id AND a.horizon = 'active_year'
WHERE t.horizon = 'total'
