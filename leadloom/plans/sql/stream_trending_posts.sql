SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT profile_link) DESC, post_url)::INT AS place,
    post_url, count(DISTINCT profile_link) AS profiles
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, scraped_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM engagements
    WHERE post_url IS NOT NULL AND profile_link IS NOT NULL AND scraped_at IS NOT NULL
)
GROUP BY window_start, post_url
QUALIFY place <= 10
