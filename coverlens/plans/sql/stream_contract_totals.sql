-- uses: contract_activity
SELECT contract_id, COLUMNS('_(total|last_year)$') FROM contract_activity
