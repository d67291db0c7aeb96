WITH RECURSIVE peeled AS (
    SELECT 0 AS step, profile_link, post_url, false AS is_stable FROM touches
    UNION ALL
    SELECT step + 1, profile_link, post_url, bool_and(stays) OVER ()
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY profile_link) >= 3 AND count(*) OVER (PARTITION BY post_url) >= 10 AS stays
        FROM peeled WHERE NOT is_stable
    )
    QUALIFY stays
)
SELECT kind, node, count(*) FILTER (is_stable) AS core_touches, count(*) FILTER (step = 0) AS all_touches
FROM (
    SELECT 'person' AS kind, profile_link AS node, step, is_stable FROM peeled
    UNION ALL SELECT 'post', post_url, step, is_stable FROM peeled
)
GROUP BY ALL
HAVING core_touches > 0
