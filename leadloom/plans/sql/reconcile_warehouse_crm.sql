SELECT profile_link, count(*) FILTER (source = 'stored') AS stored_rows,
    count(DISTINCT id) FILTER (source = 'created') AS times_created,
    count(DISTINCT [id]) FILTER (source = 'listed') AS crm_records,
    CASE WHEN crm_records > 1 OR times_created > 1 THEN 'duplicated' WHEN stored_rows = 0 THEN 'not_stored'
        WHEN crm_records = 1 THEN 'in_sync' WHEN times_created = 1 THEN 'created_not_listed' ELSE 'pending' END
        AS verdict
FROM (
    SELECT profile_link, 'stored' AS source, NULL::BIGINT AS id FROM stored_contacts
    UNION ALL SELECT profile_link, 'created', attempt_id FROM delivery_log WHERE status = 201
    UNION ALL SELECT link, 'listed', vid FROM lead_list
)
WHERE profile_link <> ''
GROUP BY profile_link
