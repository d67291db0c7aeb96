SELECT attempt_id, a.profile_link, sent_at,
    first(post_url ORDER BY scraped_at DESC, row_seq DESC) AS post_url,
    first(reaction_type ORDER BY scraped_at DESC, row_seq DESC) AS reaction_type,
    max(scraped_at) AS scraped_at, count(DISTINCT post_url) AS posts_before
FROM (SELECT DISTINCT * FROM delivery_log WHERE status = 201) a
LEFT JOIN (SELECT * FROM engagements WHERE post_url IS NOT NULL) e
    ON e.profile_link = a.profile_link AND scraped_at <= sent_at
GROUP BY attempt_id, a.profile_link, sent_at
