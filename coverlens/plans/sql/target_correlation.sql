-- uses: clean_contracts, hot_levels
WITH numbers AS (
    SELECT contract_ref,
        COLUMNS(* EXCLUDE (
            contract_ref, start_date, eff_end_date, terminated, ds_terminated, termination_reason,
            product_code, main_product_code, nationality, holder_country
        ))::DOUBLE
    FROM clean_contracts
), candidates AS (
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE contract_ref) INTO NAME feature VALUE x)
    UNION ALL
    SELECT contract_ref, d.hot, (l.hot IS NOT DISTINCT FROM d.hot)::DOUBLE
    FROM hot_levels l
    JOIN (SELECT DISTINCT attribute, hot FROM hot_levels WHERE hot IS NOT NULL) d USING (attribute)
), targets AS (
    SELECT contract_ref, unnest(['terminated', 'ds_terminated']) AS target,
        unnest([terminated, ds_terminated]) AS y
    FROM clean_contracts
), scored AS (
    SELECT target, feature, corr(x, y) AS correlation
    FROM candidates JOIN targets USING (contract_ref)
    GROUP BY ALL HAVING count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT target,
    (row_number() OVER (PARTITION BY target ORDER BY round(abs(correlation), 9) DESC, feature))::INT
        AS position,
    feature, correlation
FROM scored QUALIFY position <= 20
