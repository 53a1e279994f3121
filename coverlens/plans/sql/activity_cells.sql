-- Each of the twenty activity measures of each contract, nulls included.
-- uses: contract_activity
SELECT *
FROM (SELECT contract_id, COLUMNS('_(total|year)$')::DOUBLE FROM contract_activity)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE contract_id)))
