-- uses: neighbour_votes
SELECT * FROM neighbour_votes
WHERE k = CASE metric WHEN 'chebyshev' THEN 7 WHEN 'manhattan' THEN 3 ELSE 5 END
