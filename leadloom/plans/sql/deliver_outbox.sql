SELECT profile_link, if(attempt_id IS NULL, 201, logged) AS status, coalesce(status = 201, false) AS ok,
    CASE WHEN status IS NULL THEN 'no answer' WHEN NOT ok THEN coalesce(response, '') END AS error
FROM (SELECT DISTINCT profile_link FROM stored_contacts WHERE profile_link IS NOT NULL)
LEFT JOIN (
    SELECT profile_link, attempt_id, status AS logged, response FROM delivery_log
    QUALIFY row_number() OVER (PARTITION BY profile_link ORDER BY sent_at, attempt_id) = 1
) USING (profile_link)
