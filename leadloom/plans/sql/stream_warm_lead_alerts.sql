SELECT profile_link, row_seq, export_date, name, lag(post_url, 2) OVER person AS first_post,
    lag(post_url) OVER person AS second_post, post_url AS third_post
FROM person_rows
WHERE row_seq IN (SELECT place FROM touches)
WINDOW person AS (PARTITION BY profile_link ORDER BY row_seq)
QUALIFY row_number() OVER person = 3
