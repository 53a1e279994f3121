WITH fields AS (
    SELECT file_name, line_no, [trim(field, ' ') FOR field IN string_split(line_text, ';')] AS f
    FROM adjustment_files WHERE line_no <> 1
)
SELECT file_name, line_no, f[1] AS product_code, nullif(f[2], '') AS main_product_code,
    nullif(f[3], '') AS main_product_name, f[4] AS zone_code, try_cast(f[5] AS INT) AS deductible,
    try_cast(f[6] AS INT) AS min_age, try_cast(f[7] AS INT) AS max_age,
    try_strptime(f[8], '%d.%m.%Y')::DATE AS adjustment_date,
    try_cast(f[9] AS DECIMAL(18, 2)) AS premium_old,
    try_cast(f[10] AS DECIMAL(18, 2)) AS premium_new
FROM fields
WHERE year(adjustment_date) >= 1 AND regexp_full_match(
    array_to_string(f, ';'),
    '[^;]+;[^;]*;[^;]*;[^;]+;\d{1,9};\d{0,3};\d{0,3};\d\d\.\d\d\.\d{4}(;\d{1,16}(\.\d\d?)?){2}'
)
