-- Entries with `props`, a map of their scalar properties.
SELECT *, map(names, list_transform(names, lambda name:
    CASE WHEN json_type(entry, '$.properties.' || name || '.value') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(entry, '$.properties.' || name || '.value')
        WHEN json_type(entry, '$.properties.' || name) NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(entry, '$.properties.' || name) END)) AS props
FROM (
    SELECT *, ['firstname', 'lastname', 'email', 'company', 'createdate', 'lead_stage', 'lead_outreached',
        'lead_profile_url', 'latest_funding_date', 'latest_funding_stage', 'total_funding', 'post_id', 'post',
        'hs_linkedin_url', 'jobtitle'] AS names
    FROM raw_entries
)
