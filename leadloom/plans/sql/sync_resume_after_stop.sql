SELECT profile_link, count(DISTINCT attempt_id) AS earlier_attempts,
    if(bool_or(status = 201), 'skip', 'send') AS action, if(bool_or(status = 201), 0, 1)::BIGINT AS new_receipts
FROM (SELECT DISTINCT profile_link FROM stored_contacts ANTI JOIN lead_list ON profile_link = coalesce(link, ''))
LEFT JOIN delivery_log USING (profile_link)
GROUP BY profile_link
