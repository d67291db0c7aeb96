WITH contacts AS (
    SELECT * FROM stored_contacts UNION ALL BY NAME SELECT * FROM appended_rows WHERE target = 'contacts'
), posts AS (
    SELECT * FROM stored_posts UNION ALL BY NAME SELECT * FROM appended_rows WHERE target = 'posts'
), leads AS (
    SELECT c.profile_link, c.name, c.occupation, c.post_id, p.post_name
    FROM contacts c LEFT JOIN posts p ON c.post_id = p.post_id
    QUALIFY row_number() OVER (
        PARTITION BY c.profile_link ORDER BY c.post_id, p.post_name, c.source_user_id, c.name, c.occupation) = 1
)
SELECT profile_link AS hs_linkedin_url,
    coalesce(split_part(name, ' ', 1), '') AS firstname,
    coalesce(regexp_extract(name, '(?s) (.*)', 1), '') AS lastname,
    occupation AS jobtitle, post_id, post_name,
    if(profile_link IS NULL OR firstname = '', 400, 201) AS status, status = 201 AS ok,
    NOT EXISTS (FROM stored_contacts s WHERE s.profile_link IS NOT DISTINCT FROM leads.profile_link) AS newly_stored
FROM leads ANTI JOIN lead_list ON profile_link = coalesce(link, '')
