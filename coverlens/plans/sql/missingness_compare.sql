WITH sided AS (
    SELECT *, nationality IS NULL AS nationality_missing,
        (net_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        min(cents) OVER (PARTITION BY nationality IS NULL) AS low,
        max(cents) OVER (PARTITION BY nationality IS NULL) AS high
    FROM ledger
), levels AS (
    SELECT nationality_missing, line_kind, status_code, cmp_private, zone_desc,
        CASE WHEN cents = low THEN 1 WHEN cents = high THEN 10
            ELSE 10 * (cents - low) // (high - low) + 1 END::VARCHAR AS net_amount
    FROM sided
)
SELECT nationality_missing, column_name, level, count(*) AS lines,
    count(*) / sum(count(*)) OVER (PARTITION BY nationality_missing, column_name) AS share
FROM (UNPIVOT levels ON COLUMNS(* EXCLUDE nationality_missing) INTO NAME column_name VALUE level)
GROUP BY nationality_missing, column_name, level
