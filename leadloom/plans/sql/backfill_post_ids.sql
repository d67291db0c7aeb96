SELECT post_url, platform, if(action = 'filled', id, post_id) AS post_id,
    if(action = 'filled', post, post_name) AS post_name, action
FROM (
    SELECT *, CASE WHEN post_id <> '' THEN 'kept' WHEN link IS NULL THEN 'unresolved' ELSE 'filled' END AS action
    FROM stored_posts
    LEFT JOIN (SELECT * FROM post_links WHERE id <> '' QUALIFY link_seq = min(link_seq) OVER (PARTITION BY link))
        ON link = post_url
)
