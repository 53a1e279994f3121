SELECT main_product_code, main_product_name,
    'Product' || row_number() OVER (
        ORDER BY main_product_name NULLS FIRST, main_product_code NULLS FIRST
    ) AS pseudonym,
    concat('Product ', main_product_code[3:4]) AS code_pseudonym
FROM (SELECT DISTINCT main_product_code, main_product_name FROM ledger)
