WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY profile_link) AS posts,
        EXISTS (FROM current_contacts WHERE link = profile_link AND props['lead_stage'] = 'won') AS is_customer
    FROM touches
    QUALIFY posts >= 3
)
SELECT c.profile_link AS customer_link, l.profile_link AS lead_link, count(*) AS shared_posts,
    count(*) / (c.posts + l.posts - count(*)) AS jaccard
FROM sized c JOIN sized l USING (post_url)
WHERE c.is_customer AND NOT l.is_customer
GROUP BY customer_link, lead_link, c.posts, l.posts
HAVING 2 * count(*) >= c.posts + l.posts - count(*)
