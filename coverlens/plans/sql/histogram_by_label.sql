-- uses: contract_features_export
WITH cells AS (
    UNPIVOT (
        SELECT terminated,
            COLUMNS('^(premium|claimed|claims|payout_days)_total$')::DECIMAL(28, 2)
        FROM contract_features_export
    ) ON COLUMNS(* EXCLUDE terminated) INTO NAME column_name VALUE x
), bins AS (
    SELECT column_name, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
        min(x) - margin AS low, max(x) + margin AS high, unnest(range(1, 11))::INT AS bin_no
    FROM cells GROUP BY column_name
), edges AS (
    SELECT column_name, bin_no, low + (high - low) * (bin_no - 1) * 0.1 AS lower_edge,
        low + (high - low) * bin_no * 0.1 AS upper_edge
    FROM bins
)
SELECT e.column_name, bin_no, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge,
    count(*) FILTER (terminated = 1) AS terminated_contracts,
    count(*) FILTER (terminated = 0) AS other_contracts
FROM edges e
LEFT JOIN cells c
    ON c.column_name = e.column_name AND x >= lower_edge AND (x < upper_edge OR bin_no = 10)
GROUP BY ALL
