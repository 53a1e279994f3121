WITH parsed AS (
    SELECT tariff_code, product_code, zone_code, min_age, max_age,
        CASE WHEN regexp_full_match(COLUMNS('.*_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND COLUMNS('.*_date') BETWEEN '1677-09-22' AND '2262-04-11'
            THEN try_cast(COLUMNS('.*_date') AS DATE) END AS "\0"
    FROM premium_definitions
)
SELECT * REPLACE (
    coalesce(end_date, DATE '2099-12-21') AS end_date,
    coalesce(eff_end_date, DATE '2099-12-21') AS eff_end_date
)
FROM parsed
