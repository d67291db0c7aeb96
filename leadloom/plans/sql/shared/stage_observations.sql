-- The stage of each contact in each snapshot that shows one.
SELECT * FROM (
    SELECT vid, snapshot_date, props['lead_stage'] AS lead_stage
    FROM entries
    WHERE vid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid, snapshot_date ORDER BY page_id DESC, entry_no DESC) = 1
) WHERE lead_stage <> ''
