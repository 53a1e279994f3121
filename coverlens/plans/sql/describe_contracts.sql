-- uses: clean_contracts
SELECT column_name, count(x) AS filled, avg(x) AS mean, stddev_samp(x) AS deviation,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (
    SELECT COLUMNS(* EXCLUDE (
        contract_ref, start_date, eff_end_date, termination_reason, product_code,
        main_product_code, nationality, holder_country, expatriate, additional_insurance
    ))::DOUBLE
    FROM clean_contracts
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
