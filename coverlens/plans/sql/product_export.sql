WITH named AS (
    SELECT * REPLACE ('Product ' || main_product_code[3:4] AS main_product_name)
    FROM products LEFT JOIN product_groups USING (group_code)
)
SELECT
    nullif(regexp_replace(
        COLUMNS('^(product_code|main_product_.*)'), '[^\x00-\xFF]', '?', 'g'
    ), '') AS "\0",
    product_category, coalesce(product_category = 1, false)::INT AS is_health, group_code,
    nullif(regexp_replace(group_name, '[^\x00-\xFF]', '?', 'g'), '') AS group_name,
    nullif(regexp_replace(COLUMNS('^own_.*'), '[^\x00-\xFF]', '?', 'g'), '') AS "\0",
    max_policy_duration, max_renewal_duration, max_renewals, min_age, max_age, max_sign_age
FROM named
