-- uses: standard_scale
WITH points AS (
    SELECT contract_ref, list_transform(
        [insured_age, policy_age, apply_days, premium_total, claimed_total, claims_total,
            payout_days_total], lambda x: coalesce(x, 0)) AS point
    FROM standard_scale
), gaps AS (
    SELECT own.contract_ref, other.contract_ref AS neighbour,
        list_transform(own.point, lambda x, axis: abs(x - other.point[axis])) AS gap
    FROM points own LEFT JOIN points other ON own.contract_ref <> other.contract_ref
), distances AS (
    SELECT contract_ref, neighbour, unnest(['chebyshev', 'manhattan', 'minkowski']) AS metric,
        unnest([list_max(gap), list_sum(gap), sqrt(list_sum(list_transform(gap, lambda x: x * x)))])
            AS distance
    FROM gaps
), nearest AS (
    SELECT *, row_number() OVER (
        PARTITION BY contract_ref, metric ORDER BY round(distance, 6), neighbour) AS place
    FROM distances QUALIFY place <= 5
), listed AS (
    SELECT contract_ref, metric, string_agg(neighbour, ',' ORDER BY place) AS neighbour_refs,
        arg_max(distance, place) AS distance
    FROM nearest GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY round(distance, 6) DESC, contract_ref)
    AS unusual_rank
FROM listed
