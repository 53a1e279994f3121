-- uses: contract_features_export
WITH counted AS (
    UNPIVOT (
        SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) AS "\0"
        FROM contract_features_export
    ) ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE missing
)
SELECT column_name, total_rows, missing,
    round_even(1000 * missing / nullif(total_rows, 0), 0) / 10 AS missing_percent,
    CASE WHEN missing_percent > 0 AND row_number() OVER worst <= 10
        THEN row_number() OVER worst END::INT AS worst_rank
FROM counted
WINDOW worst AS (ORDER BY missing DESC, column_name)
