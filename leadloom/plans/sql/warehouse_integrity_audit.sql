SELECT target, if(key IS NULL, 'null_key', 'repeated_key') AS issue, key AS offending_value, count(*) AS affected_rows
FROM (
    SELECT 'contacts' AS target, profile_link AS key FROM stored_contacts
    UNION ALL SELECT 'companies', company_id FROM stored_companies
    UNION ALL SELECT 'posts', post_url FROM stored_posts
)
GROUP BY target, key
HAVING key IS NULL OR count(*) > 1
UNION ALL
SELECT 'contacts', 'unknown_post', post_id, count(*) FROM stored_contacts ANTI JOIN stored_posts USING (post_id)
WHERE post_id IS NOT NULL
GROUP BY post_id
UNION ALL
SELECT 'contacts', 'ambiguous_post', post_id, count(*) FROM stored_contacts
WHERE post_id IN (SELECT post_id FROM stored_posts GROUP BY post_id HAVING min(post_name) < max(post_name))
GROUP BY post_id
