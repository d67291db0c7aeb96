WITH target AS (
    SELECT * FROM stored_contacts WHERE profile_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_link ORDER BY post_id, name, occupation, degree) = 1
), scraped AS (
    SELECT profile_link, arg_max(name, row_seq) AS name, arg_max(occupation, row_seq) AS occupation,
        arg_max(degree, row_seq) AS degree, first(post_id ORDER BY row_seq) AS post_id
    FROM person_rows LEFT JOIN sheet USING (post_url)
    GROUP BY profile_link
)
SELECT profile_link, coalesce(s.name, t.name) AS name, coalesce(s.occupation, t.occupation) AS occupation,
    coalesce(s.degree, t.degree) AS degree, if(t.profile_link IS NULL, s.post_id, t.post_id) AS post_id,
    CASE WHEN t.profile_link IS NULL THEN 'inserted'
        WHEN coalesce(s.name, t.name) IS DISTINCT FROM t.name
            OR coalesce(s.occupation, t.occupation) IS DISTINCT FROM t.occupation
            OR coalesce(s.degree, t.degree) IS DISTINCT FROM t.degree THEN 'updated'
        ELSE 'unchanged' END AS action
FROM target t FULL JOIN scraped s USING (profile_link)
