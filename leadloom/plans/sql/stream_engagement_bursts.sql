SELECT profile_link, min(scraped_at) AS started_at, max(scraped_at) AS ended_at, count(*) AS sightings,
    count(DISTINCT post_url) AS posts
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY profile_link ORDER BY scraped_at) AS burst
    FROM (
        SELECT *,
            scraped_at > lag(scraped_at) OVER (PARTITION BY profile_link ORDER BY scraped_at) + INTERVAL 24 HOUR
                AS starts
        FROM (SELECT DISTINCT profile_link, post_url, scraped_at FROM person_rows)
        WHERE post_url IS NOT NULL AND scraped_at IS NOT NULL
    )
)
GROUP BY profile_link, burst
