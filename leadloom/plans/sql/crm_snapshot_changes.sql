WITH snapshots AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM crm_pages WHERE list_id = '246')
), observed AS (
    SELECT snapshot_date, vid, props FROM entries WHERE list_id = '246' AND vid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, vid ORDER BY page_id DESC, entry_no DESC) = 1
), compared AS (
    SELECT *, CASE WHEN earlier IS NULL THEN 'added' WHEN props IS NULL THEN 'removed' ELSE 'edited' END AS change,
        array_to_string(list_filter(['email', 'hs_linkedin_url', 'jobtitle', 'lead_stage'],
            lambda name: earlier[name] IS DISTINCT FROM props[name]), ',') AS differing
    FROM observed
    FULL JOIN (SELECT next_date AS snapshot_date, vid, props AS earlier FROM observed NATURAL JOIN snapshots)
        USING (snapshot_date, vid)
)
SELECT snapshot_date, vid, change, if(change = 'edited', differing, NULL) AS changed_properties,
    earlier['lead_stage'] AS old_stage, props['lead_stage'] AS new_stage
FROM compared
WHERE snapshot_date IN (SELECT next_date FROM snapshots) AND (change <> 'edited' OR differing <> '')
