WITH attempts AS (SELECT DISTINCT *, sent_at::DATE AS sent_date FROM delivery_log)
SELECT sent_date, count(*) AS attempts, count(*) FILTER (status = 201) AS succeeded,
    count(*) FILTER (status IS DISTINCT FROM 201) AS failed, count(*) - count(status) AS unanswered,
    count(DISTINCT profile_link) FILTER (status = 201) AS leads_created,
    (SELECT status FROM attempts b WHERE b.sent_date = a.sent_date AND status <> 201
        GROUP BY status ORDER BY count(*) DESC, status LIMIT 1) AS top_failure_status
FROM attempts a
GROUP BY sent_date
