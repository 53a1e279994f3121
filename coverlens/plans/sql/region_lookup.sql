-- uses: policy_master, country_places
SELECT contract_id,
    coalesce(n.region, nationality, 'XX') AS nation_region,
    coalesce(n.subregion, nationality, 'XX') AS nation_subregion,
    coalesce(h.region, holder_country, 'XX') AS holder_region,
    coalesce(h.subregion, holder_country, 'XX') AS holder_subregion
FROM policy_master
LEFT JOIN country_places n ON n.kind = 'code' AND n.value = nationality
LEFT JOIN country_places h ON h.kind = 'name' AND h.value = holder_country
