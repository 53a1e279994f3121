SELECT
    CASE
        WHEN contract_id IS NULL THEN 'no_contract'
        WHEN line_kind IS NULL OR line_kind NOT IN ('P', 'S') THEN 'bad_kind'
        WHEN period_start IS NULL THEN 'no_period'
        ELSE 'accepted'
    END AS outcome,
    date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS posted_month,
    count(*) AS lines, coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS net_total
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger)
GROUP BY ALL
