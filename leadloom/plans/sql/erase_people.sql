WITH uses AS (
    SELECT link AS profile_link, 'listed' AS origin FROM current_contacts WHERE props['lead_stage'] = 'lost'
    UNION ALL SELECT profile_link, 'contacts' FROM stored_contacts
    UNION ALL SELECT profile_link, 'log' FROM delivery_log
    UNION ALL SELECT profile_link, 'export' FROM engagements
), judged AS (
    SELECT *, coalesce(canonical <> '', false) AND bool_or(origin = 'listed') OVER (PARTITION BY canonical) AS erased
    FROM (
        SELECT *, rtrim(regexp_replace(regexp_replace(regexp_replace(lower(trim(profile_link, WHITE_SPACE)),
            '(?s)[?#].*', ''), '^https?://', ''), '^www\.', ''), '/') AS canonical
        FROM uses
    )
), batch AS (
    SELECT * FROM engagements ANTI JOIN (SELECT profile_link FROM judged WHERE erased) USING (profile_link)
), loaded AS (
    SELECT profile_link, 'contacts' AS origin, false AS erased
    FROM (
        SELECT * FROM batch
        QUALIFY row_seq = min(row_seq) OVER (PARTITION BY profile_link)
            AND row_seq IS DISTINCT FROM min(row_seq)
                FILTER (company_name || company_url || followers_count IS NOT NULL) OVER (PARTITION BY company_url)
    ) ANTI JOIN stored_contacts USING (profile_link)
)
SELECT profile_link, erased,
    count(*) FILTER (erased AND origin <> 'export') AS deleted_rows,
    count(*) FILTER (erased AND origin = 'export') AS blocked_rows,
    count(*) FILTER (NOT erased AND origin = 'contacts') AS contact_rows,
    count(*) FILTER (NOT erased AND origin = 'log') AS log_rows
FROM (SELECT * FROM judged WHERE origin <> 'listed' UNION ALL BY NAME SELECT * FROM loaded)
GROUP BY ALL
