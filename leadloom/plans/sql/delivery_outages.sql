SELECT first(attempt_id ORDER BY sent_at, attempt_id) AS first_attempt_id, min(sent_at) AS started_at,
    max(sent_at) AS ended_at, count(*) AS attempts, count(DISTINCT profile_link) AS leads
FROM (
    SELECT *, row_number() OVER (ORDER BY sent_at, attempt_id)
        - row_number() OVER (PARTITION BY blocked ORDER BY sent_at, attempt_id) AS run
    FROM (SELECT DISTINCT *, status IS NULL OR status = 429 OR status >= 500 AS blocked FROM delivery_log)
)
WHERE blocked
GROUP BY run
HAVING count(*) >= 3
