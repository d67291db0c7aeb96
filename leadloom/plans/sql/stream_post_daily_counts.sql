SELECT post_url, scraped_at::DATE AS seen_date, count(*) AS sightings, count(company_url) AS company_sightings,
    max(scraped_at) AS last_seen
FROM (SELECT DISTINCT post_url, scraped_at, profile_link, company_url FROM engagements)
WHERE post_url IS NOT NULL AND scraped_at IS NOT NULL
GROUP BY ALL
