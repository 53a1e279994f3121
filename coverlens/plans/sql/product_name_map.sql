SELECT DISTINCT p.product_code, p.short_name, p.main_product_code,
    concat('Product ', p.main_product_code[3:4]) AS main_pseudonym,
    l.main_product_name AS ledger_name
FROM products p
LEFT JOIN ledger l ON l.main_product_code = p.main_product_code AND l.main_product_name <> ''
