SELECT profile_link, count(*) OVER lead AS attempts, sent_at AS last_sent_at, status AS last_status,
    response AS last_response, if(status <> 429 AND status < 500, 'review', 'retry') AS action
FROM (SELECT DISTINCT * FROM delivery_log WHERE profile_link IS NOT NULL)
WINDOW lead AS (PARTITION BY profile_link)
QUALIFY count(*) FILTER (status = 201) OVER lead = 0
    AND row_number() OVER (lead ORDER BY sent_at DESC, attempt_id DESC) = 1
