-- CRM pages with `page`, the body of those that are readable, and the offset that each promises.
SELECT *,
    page IS NOT NULL AS readable,
    CASE WHEN json_type(page, '$.contacts') = 'ARRAY' THEN json_extract(page, '$.contacts[*]') ELSE [] END AS listed,
    CASE WHEN json_type(page, '$."has-more"') = 'BOOLEAN' AND (page ->> '$."has-more"') = 'true'
        AND json_type(page, '$."vid-offset"') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(page ->> '$."vid-offset"' AS BIGINT) END AS next_offset
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS page
    FROM crm_pages
)
