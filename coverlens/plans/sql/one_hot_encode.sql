-- uses: hot_levels
SELECT contract_ref,
    max(hot) FILTER (attribute = 'main_product_code') AS main_product_hot,
    max(hot) FILTER (attribute = 'nation_region') AS nation_region_hot,
    max(hot) FILTER (attribute = 'holder_region') AS holder_region_hot,
    (SELECT count(DISTINCT hot) FROM hot_levels)::INT AS dummy_columns
FROM hot_levels GROUP BY contract_ref
