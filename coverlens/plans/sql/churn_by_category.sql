-- uses: clean_contracts
SELECT feature, value, count(*) AS contracts, avg(terminated) AS churn_rate,
    avg(ds_terminated) AS ds_churn_rate, count(*) / (SELECT count(*) FROM clean_contracts) AS share
FROM (
    SELECT terminated, ds_terminated,
        unnest([
            'terminated', 'ds_terminated', 'main_product_code', 'nationality', 'holder_country',
            'expatriate', 'additional_insurance', 'paid'
        ]) AS feature,
        unnest([
            terminated::TEXT, ds_terminated::TEXT, main_product_code, nationality, holder_country,
            expatriate::TEXT, additional_insurance::TEXT, paid::TEXT
        ]) AS value
    FROM clean_contracts
)
GROUP BY feature, value
