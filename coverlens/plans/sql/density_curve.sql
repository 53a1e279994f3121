WITH amounts AS (
    SELECT line_kind, net_amount::DOUBLE AS x FROM ledger
    WHERE line_kind IN ('P', 'S') AND net_amount IS NOT NULL
), kinds AS (
    SELECT line_kind, min(x) AS low, max(x) AS high, stddev_samp(x) * count(*) ^ (-0.2) AS bandwidth
    FROM amounts GROUP BY line_kind HAVING low < high
), grid AS (
    SELECT *, low + point_no * (high - low) / 199 AS amount
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM kinds)
)
SELECT line_kind, point_no, amount, bandwidth,
    avg(exp(-(((amount - x) / bandwidth) ^ 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM grid JOIN amounts USING (line_kind)
GROUP BY line_kind, point_no, amount, bandwidth
