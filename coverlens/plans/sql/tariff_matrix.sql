SELECT l.*, v.tariff_name, v.product_code, v.zone_model, v.valid_from,
    p.main_product_name, p.product_family, p.sub_product_code, p.sub_product_name
FROM tariff_lines l
LEFT JOIN tariff_versions v ON v.tariff_code = l.tariff_code
LEFT JOIN products p ON p.product_code = v.product_code
