-- The region and subregion that each listed country code and name stands for.
-- uses: country_list_load
SELECT kind, value, region, subregion
FROM (
    SELECT 'code' AS kind, country_code AS value, region, subregion, 0 AS priority, country_code
    FROM country_list_load
    UNION ALL SELECT 'name', country_name, region, subregion, 0, country_code FROM country_list_load
    UNION ALL VALUES ('code', 'DE', 'Germany', 'Germany', 1, ''), ('code', 'XX', 'XX', 'XX', 1, ''),
        ('name', 'Germany', 'Germany', 'Germany', 1, ''), ('name', 'XX', 'XX', 'XX', 1, '')
)
QUALIFY row_number() OVER (PARTITION BY kind, value ORDER BY priority DESC, country_code DESC) = 1
