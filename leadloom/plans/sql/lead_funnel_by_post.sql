SELECT post_url, count(*) AS people,
    count(*) FILTER (profile_link IN (SELECT profile_link FROM stored_contacts)) AS stored,
    count(*) FILTER (profile_link IN (SELECT link FROM current_contacts)) AS in_crm,
    count(*) FILTER (profile_link IN (SELECT link FROM current_contacts WHERE props['lead_outreached'] = 'true'))
        AS outreached,
    count(*) FILTER (is_won) AS won,
    avg(coalesce(is_won, false)::INT) FILTER (profile_link IN (SELECT link FROM current_contacts)) AS win_rate
FROM (
    SELECT profile_link, first(post_url ORDER BY row_seq) AS post_url,
        profile_link IN (SELECT link FROM current_contacts WHERE props['lead_stage'] = 'won') AS is_won
    FROM person_rows
    GROUP BY profile_link
)
GROUP BY post_url
