-- uses: neighbour_votes
SELECT metric, k, count(*) AS tested, count(*) FILTER (actual = predicted) AS correct,
    correct / tested AS accuracy,
    row_number() OVER (PARTITION BY metric ORDER BY correct DESC, k) = 1 AS best
FROM neighbour_votes GROUP BY metric, k
