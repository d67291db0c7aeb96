WITH stored AS (
    SELECT 'contacts' AS target, profile_link AS record_key FROM stored_contacts
    UNION ALL SELECT 'companies', company_id FROM stored_companies
    UNION ALL SELECT 'posts', post_url FROM stored_posts
)
SELECT target, record_key, count(*) FILTER (is_old) AS rows_before,
    if(rows_before > 0, rows_before, count(*)) AS rows_after
FROM (
    SELECT *, true AS is_old FROM stored
    UNION ALL SELECT target, coalesce(profile_link, company_id, post_url), false FROM appended_rows
)
GROUP BY target, record_key
