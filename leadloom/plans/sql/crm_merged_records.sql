WITH records AS (
    SELECT *, row_number() OVER (ORDER BY snapshot_date, page_id, entry_no) AS age
    FROM current_contacts JOIN identity_clusters USING (vid)
    WHERE cluster_size > 1
)
SELECT cluster_vid, count(*) AS records,
    arg_max(nullif(trim(props['firstname'], WHITE_SPACE), ''), age) AS firstname,
    arg_max(nullif(trim(props['lastname'], WHITE_SPACE), ''), age) AS lastname,
    arg_max(nullif(trim(props['jobtitle'], WHITE_SPACE), ''), age) AS jobtitle,
    arg_max(nullif(trim(props['email'], WHITE_SPACE), ''), age) AS email,
    arg_max(nullif(link, ''), age) AS hs_linkedin_url,
    arg_max(props['lead_stage'],
        list_position(['new', 'contacted', 'replied', 'meeting', 'lost', 'won'], props['lead_stage'])) AS lead_stage
FROM records
GROUP BY cluster_vid
