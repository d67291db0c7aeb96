-- One row per person and post.
SELECT profile_link, post_url, min(row_seq) AS place, min(scraped_at) AS first_at, max(scraped_at) AS last_at
FROM person_rows
WHERE post_url IS NOT NULL
GROUP BY ALL
