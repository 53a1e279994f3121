-- The cleaned contracts, of which the fifth that started last is held out.
-- uses: clean_contracts
SELECT *,
    CASE WHEN 5 * row_number() OVER (ORDER BY start_date NULLS LAST, contract_ref)
        <= 4 * count(*) OVER () THEN 'train' ELSE 'test' END AS split
FROM clean_contracts
