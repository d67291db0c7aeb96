WITH wanted AS (
    SELECT DISTINCT lower(trim(string_split(props['email'], '@')[2], WHITE_SPACE)) AS domain
    FROM lead_list
    WHERE domain <> ''
), answers AS (
    SELECT domain, 0 AS requests, body FROM wanted LEFT JOIN org_profiles USING (domain)
    UNION ALL
    SELECT domain, requests, if(reply_id IS NULL, '{}', body)
    FROM (SELECT domain, unnest([1, 2]) AS requests FROM wanted)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY reply_id) AS requests FROM directory_replies)
        USING (domain, requests)
), judged AS (
    SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS answer,
        CASE WHEN answer IS NULL THEN 'failed' WHEN json_type(answer, '$.organization') = 'OBJECT' THEN 'found'
            WHEN json_type(answer, '$.error') <> 'NULL' THEN 'failed' ELSE 'none' END AS outcome
    FROM answers
)
SELECT domain, requests::BIGINT AS requests, outcome, body
FROM judged
WHERE outcome <> 'failed' OR requests = 2
QUALIFY requests = min(requests) OVER (PARTITION BY domain)
