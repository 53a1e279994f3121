-- uses: ledger_cells
WITH cells AS (
    SELECT 'ledger' AS table_name, * FROM ledger_cells
    UNION ALL
    SELECT 'premium_definitions', column_name, cell.kind, cell.value
    FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR}
            FROM premium_definitions
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
), days AS (
    SELECT *,
        CASE WHEN regexp_full_match(value, '\d{4}-\d\d(-\d\d)?|\d\d\.\d\d\.\d{4}')
            AND NOT contains(value, '0000')
            THEN try_strptime(value, ['%Y-%m-%d', '%d.%m.%Y', '%Y-%m'])::DATE END AS day
    FROM cells WHERE kind = 'VARCHAR'
)
SELECT table_name, column_name, count(value) AS filled, count(day) AS parsed,
    filled > 0 AND parsed = filled AS is_date,
    CASE WHEN is_date THEN min(day) END AS earliest, CASE WHEN is_date THEN max(day) END AS latest
FROM days GROUP BY table_name, column_name
