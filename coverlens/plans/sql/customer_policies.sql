-- Contracts since 2017 whose holder has an address and whose insured person is a real customer.
SELECT c.*, p.birth_date, p.gender, p.nationality,
    (SELECT min(country_name) FROM holder_addresses a WHERE a.holder_id = c.holder_id)
        AS holder_country
FROM policies c
JOIN persons p ON p.person_id = c.insured_id
JOIN person_groups g ON g.group_code = p.group_code
WHERE c.start_date >= DATE '2017-01-01'
    AND g.group_name NOT ILIKE '%test%'
    AND c.holder_id IN (SELECT holder_id FROM holder_addresses)
