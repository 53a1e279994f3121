-- For each cleaned contract and encoded attribute, the 0/1 column that is 1.
-- uses: clean_contracts, country_places
WITH levels AS (
    SELECT contract_ref,
        unnest(['main_product_code', 'nation_region', 'holder_region']) AS attribute,
        unnest([
            main_product_code, coalesce(n.region, nationality), coalesce(h.region, holder_country)
        ]) AS level
    FROM clean_contracts
    LEFT JOIN country_places n ON n.kind = 'code' AND n.value = nationality
    LEFT JOIN country_places h ON h.kind = 'name' AND h.value = holder_country
), folded AS (
    SELECT contract_ref, attribute, min(level) OVER (PARTITION BY attribute) AS base,
        CASE WHEN attribute <> 'main_product_code' AND level <> base
            AND 1000 * count(*) OVER (PARTITION BY attribute, level)
                < count(*) OVER (PARTITION BY attribute)
            THEN 'XX' ELSE level END AS counted_as
    FROM levels
)
SELECT contract_ref, attribute, attribute || '_' || nullif(counted_as, base) AS hot FROM folded
