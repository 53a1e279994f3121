-- uses: policy_master
WITH reasons AS (
    SELECT termination_reason, count(*) AS contracts,
        sum(terminated)::BIGINT AS terminated_contracts,
        CASE WHEN regexp_full_match(termination_reason, '[0-9]{1,18}')
            THEN termination_reason::BIGINT END AS reason_code
    FROM policy_master WHERE termination_reason IS NOT NULL GROUP BY termination_reason
)
SELECT termination_reason, contracts, terminated_contracts,
    terminated_contracts / nullif(sum(terminated_contracts) OVER (), 0) AS share, reason_code,
    CASE WHEN reason_code IS NOT NULL
        THEN dense_rank() OVER (ORDER BY reason_code NULLS LAST) END::INT AS code_order
FROM reasons
