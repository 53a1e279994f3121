-- uses: screened_contracts
SELECT step, rule,
    (SELECT count(*) FROM screened_contracts WHERE imputed AND failed_step = step) AS removed,
    (SELECT count(*) FROM screened_contracts WHERE imputed AND coalesce(failed_step, 9) > step)
        AS remaining
FROM (
    VALUES (1, 'product'), (2, 'premium'), (3, 'negative'), (4, 'days'), (5, 'claims'),
        (6, 'claimed'), (7, 'rare'), (8, 'ratio')
) AS rules (step, rule)
