SELECT contract_id, load_no, row_number() OVER (ORDER BY load_no, contract_id) AS ordinal,
    'p' || ordinal AS contract_ref
FROM (
    SELECT contract_id,
        CASE WHEN make_timestamp(epoch_us(min(posted_at))) < DATE '2023-01-01' THEN 1 ELSE 2 END
            AS load_no
    FROM ledger WHERE contract_id IS NOT NULL GROUP BY contract_id
)
