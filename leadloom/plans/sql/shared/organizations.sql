-- The directory's answers, typed.
SELECT domain,
    CASE WHEN answer IS NULL THEN 'invalid' WHEN json_type(org) = 'OBJECT' THEN 'found' ELSE 'none' END AS outcome,
    if(json_type(org, '$.name') = 'VARCHAR', org ->> '$.name', NULL) AS company_name,
    if(json_type(org, '$.crunchbase_url') = 'VARCHAR', org ->> '$.crunchbase_url', NULL) AS crunchbase_url,
    try_cast((org -> '$.total_funding')::VARCHAR AS DOUBLE) AS total_funding,
    if(json_type(org, '$.latest_funding_stage') = 'VARCHAR', org ->> '$.latest_funding_stage', NULL)
        AS latest_funding_stage,
    try_cast((org -> '$.annual_revenue')::VARCHAR AS DOUBLE) AS annual_revenue,
    if(json_type(org, '$.latest_funding_round_date') = 'VARCHAR', org ->> '$.latest_funding_round_date', NULL)
        AS latest_funding_date,
    if(json_type(org, '$.state') = 'VARCHAR', org ->> '$.state', NULL) AS state
FROM (
    SELECT domain, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS answer,
        answer -> '$.organization' AS org
    FROM org_profiles
)
