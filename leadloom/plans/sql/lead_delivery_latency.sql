SELECT week_start, people, already_created, delivered,
    waits[(delivered + 1) // 2] AS median_seconds, waits[(9 * delivered + 9) // 10] AS p90_seconds
FROM (
    SELECT date_trunc('week', first_seen)::DATE AS week_start, count(*) AS people,
        count(*) FILTER (created < first_seen) AS already_created, count(*) FILTER (created >= first_seen) AS delivered,
        list_sort(list((epoch_us(created) - epoch_us(first_seen)) // 1000000) FILTER (created >= first_seen)) AS waits
    FROM (SELECT profile_link, min(scraped_at) AS first_seen FROM person_rows GROUP BY ALL)
    LEFT JOIN (SELECT profile_link, min(sent_at) AS created FROM delivery_log WHERE status = 201 GROUP BY ALL)
        USING (profile_link)
    WHERE first_seen IS NOT NULL
    GROUP BY ALL
)
