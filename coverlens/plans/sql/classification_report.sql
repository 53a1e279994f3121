-- uses: confusion_matrix
WITH classes AS (
    SELECT metric, actual AS entry, share_of_predicted AS p, share_of_actual AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        sum(cases) OVER (PARTITION BY metric, actual) AS n, cases
    FROM confusion_matrix QUALIFY actual = predicted
)
SELECT metric, entry, p AS precision_score, r AS recall_score, f AS f1_score, n::BIGINT AS support
FROM (
    SELECT * EXCLUDE (cases) FROM classes
    UNION ALL SELECT metric, 'macro avg', avg(p), avg(r), avg(f),
        sum(n) FROM classes GROUP BY metric
    UNION ALL
    SELECT metric, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
        sum(n)
    FROM classes GROUP BY metric
    UNION ALL
    SELECT metric, 'accuracy', sum(cases) / sum(n), sum(cases) / sum(n), sum(cases) / sum(n), sum(n)
    FROM classes GROUP BY metric
)
