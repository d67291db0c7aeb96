SELECT vid, first_snapshot, last_snapshot, domain, company_name, total_funding, latest_funding_stage
FROM (
    SELECT vid, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
        arg_max(string_split(props['email'], '@')[2], snapshot_date) AS domain
    FROM (
        SELECT * FROM entries WHERE list_id = '246' AND vid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, vid ORDER BY page_id DESC, entry_no DESC) = 1
    )
    GROUP BY vid
) LEFT JOIN organizations USING (domain)
