-- Each current contact with the lowest id and the size of its cluster.
WITH RECURSIVE held AS (
    SELECT * FROM (
        SELECT vid, 'link' AS kind, link AS value FROM current_contacts
        UNION ALL SELECT vid, 'email', lower(trim(props['email'], WHITE_SPACE)) FROM current_contacts
    ) WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 10
), linked AS (
    SELECT a.vid AS here, b.vid AS there FROM held a JOIN held b USING (kind, value)
), reached AS (
    SELECT vid, vid AS here FROM current_contacts
    UNION SELECT vid, there FROM reached JOIN linked USING (here)
)
SELECT vid, min(here) AS cluster_vid, count(*) AS cluster_size FROM reached GROUP BY vid
