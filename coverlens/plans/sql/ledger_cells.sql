-- Every cell of the ledger as text, with the name and type of its column.
SELECT column_name, cell.kind, cell.value
FROM (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM ledger)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
