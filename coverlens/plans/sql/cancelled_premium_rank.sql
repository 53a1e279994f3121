SELECT contract_id, count(*) AS cancelled_lines,
    coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS cancelled_premium,
    row_number() OVER (ORDER BY cancelled_premium DESC, contract_id) - 1 AS position,
    position - count(*) OVER () AS position_from_end
FROM ledger WHERE line_kind = 'P' AND status_code = 'S' AND contract_id IS NOT NULL
GROUP BY contract_id
