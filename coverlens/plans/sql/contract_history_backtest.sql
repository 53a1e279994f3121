-- uses: policy_master
WITH days AS (
    SELECT *, make_date(unnest(range(2018, 2023)), 6, 30) AS as_of FROM policy_master
)
SELECT d.contract_id, as_of,
    coalesce(sum(net_amount) FILTER (line_kind = 'P'), 0)::DECIMAL(28, 2) AS premium,
    coalesce(sum(net_amount) FILTER (line_kind = 'S'), 0)::DECIMAL(28, 2) AS payout,
    coalesce(sum(claimed_amount), 0)::DECIMAL(28, 2) AS claimed,
    count(*) FILTER (line_kind = 'S') AS claims,
    coalesce(max(notice_date) <= as_of + INTERVAL 1 YEAR, false)::INT AS terminated_next_year
FROM days d
LEFT JOIN ledger l ON l.contract_id = d.contract_id
    AND period_start > as_of - INTERVAL 1 YEAR AND period_start <= as_of
    AND make_timestamp(epoch_us(posted_at))::DATE <= as_of
WHERE d.start_date <= as_of
    AND coalesce(d.eff_end_date >= as_of, true) AND coalesce(notice_date > as_of, true)
GROUP BY d.contract_id, as_of
