WITH lists AS (
    SELECT list_no, CASE WHEN json_valid(body) THEN body ELSE '{}' END::JSON AS body
    FROM country_lists
), entries AS (
    SELECT list_no, unnest(body -> '$[*]') AS entry,
        generate_subscripts(body -> '$[*]', 1) AS entry_no
    FROM lists
    WHERE json_type(body) = 'ARRAY'
        AND list_bool_and([kind = 'OBJECT' FOR kind IN json_type(body, '$[*]')])
)
SELECT entry ->> 'alpha2Code' AS country_code, entry ->> 'name' AS country_name,
    entry ->> 'region' AS region, entry ->> 'subregion' AS subregion
FROM entries
WHERE country_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY list_no DESC, entry_no DESC) = 1
