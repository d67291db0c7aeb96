WITH sized AS (SELECT *, count(*) OVER (PARTITION BY post_url) AS people FROM touches)
SELECT a.post_url AS post_a, b.post_url AS post_b, a.people AS people_a, b.people AS people_b,
    count(*) AS shared_people, count(*) / (a.people + b.people - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.profile_link = b.profile_link AND a.post_url < b.post_url
GROUP BY post_a, post_b, people_a, people_b
HAVING count(*) >= 3 AND 10 * count(*) >= a.people + b.people - count(*)
