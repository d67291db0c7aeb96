SELECT grouping(source_user_id, reaction_type, degree)::INT AS summed_over, source_user_id, reaction_type, degree,
    count(*) AS reactions, count(DISTINCT profile_link) AS profiles, count(DISTINCT post_url) AS posts
FROM (
    SELECT * REPLACE (upper(reaction_type) AS reaction_type) FROM engagements
    WHERE profile_link IS NOT NULL AND post_url IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY profile_link, post_url)
)
GROUP BY CUBE (source_user_id, reaction_type, degree)
HAVING count(*) > 0
