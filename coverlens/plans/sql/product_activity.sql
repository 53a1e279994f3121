-- uses: tariff_definitions
SELECT product_code, product_name, main_product_code, main_product_name, product_family,
    (
        SELECT count(*) FROM policies c
        WHERE c.product_code = p.product_code AND sign_date IS NOT NULL AND cancel_date IS NULL
            AND (eff_end_date IS NULL OR eff_end_date >= DATE '2023-09-23')
    ) AS active_policies,
    (
        SELECT count(DISTINCT tariff_code) FROM tariff_definitions d
        WHERE d.product_code = p.product_code
    ) - 1 AS adjustments
FROM products p
