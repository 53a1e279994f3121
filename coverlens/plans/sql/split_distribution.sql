-- uses: contracts_split_by_date
WITH years AS (
    SELECT unnest(list_append(range(min(start_year), max(start_year) + 1), NULL))::INT AS start_year
    FROM contracts_split_by_date
), grid AS (
    SELECT unnest(['train', 'test']) AS split, start_year FROM years
)
SELECT g.split, g.start_year, count(c.split) AS contracts, avg(terminated) AS churn_rate,
    avg(ds_terminated) AS ds_churn_rate
FROM grid g
LEFT JOIN contracts_split_by_date c
    ON c.split = g.split AND (g.start_year IS NULL OR c.start_year = g.start_year)
GROUP BY ALL
