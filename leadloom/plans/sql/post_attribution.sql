SELECT post_url, post_name, count(*) AS people, count(*) FILTER (number = 1) AS first_touch,
    count(*) FILTER (number = total) AS last_touch, sum(1 / total) AS shared_credit
FROM (
    SELECT post_url, row_number() OVER (PARTITION BY profile_link ORDER BY place) AS number,
        count(*) OVER (PARTITION BY profile_link) AS total
    FROM touches
) LEFT JOIN sheet USING (post_url)
GROUP BY ALL
