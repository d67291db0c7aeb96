SELECT company_url, count(*) AS readings, min(scraped_at) AS first_at,
    arg_min(followers, scraped_at) AS first_followers, max(scraped_at) AS last_at,
    arg_max(followers, scraped_at) AS last_followers,
    if(readings > 1, (last_followers - first_followers) / nullif(first_followers, 0), NULL) AS growth
FROM (
    SELECT company_url, scraped_at, arg_max(digits, row_seq)::BIGINT AS followers
    FROM (SELECT *, regexp_replace(followers_count, '[^0-9]', '', 'g') AS digits FROM engagements)
    WHERE company_url IS NOT NULL AND scraped_at IS NOT NULL AND length(digits) <= 15
        AND regexp_full_match(followers_count, '[0-9]([0-9,]*[0-9])? followers?')
    GROUP BY ALL
)
GROUP BY company_url
