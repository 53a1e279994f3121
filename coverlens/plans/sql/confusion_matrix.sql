-- uses: sales_class_knn
WITH classes AS (
    SELECT DISTINCT metric, unnest([actual, predicted]) AS class FROM sales_class_knn
), cells AS (
    SELECT metric, a.class AS actual, p.class AS predicted,
        (
            SELECT count(*) FROM sales_class_knn v
            WHERE v.metric = a.metric AND v.actual = a.class AND v.predicted = p.class
        ) AS cases
    FROM classes a JOIN classes p USING (metric)
)
SELECT *,
    cases / greatest(sum(cases) OVER (PARTITION BY metric, actual), 1) AS share_of_actual,
    cases / greatest(sum(cases) OVER (PARTITION BY metric, predicted), 1) AS share_of_predicted,
    cases / sum(cases) OVER (PARTITION BY metric) AS share_of_all
FROM cells
