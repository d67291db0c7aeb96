SELECT post_url,
    row_number() OVER (PARTITION BY post_url ORDER BY posts_touched DESC, last_seen DESC, profile_link)::INT AS place,
    profile_link, posts_touched, last_seen
FROM (
    SELECT post_url, profile_link, count(*) OVER person AS posts_touched, max(last_at) OVER person AS last_seen
    FROM touches ANTI JOIN lead_list ON link = profile_link
    WINDOW person AS (PARTITION BY profile_link)
)
QUALIFY place <= 10
