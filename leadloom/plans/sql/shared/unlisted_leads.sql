-- One stored contact, with its post's name, per profile link that the lead list lacks.
SELECT *
FROM (
    SELECT c.*, p.post_name
    FROM stored_contacts c LEFT JOIN stored_posts p ON c.post_id = p.post_id
    QUALIFY row_number() OVER (PARTITION BY profile_link ORDER BY c.post_id, post_name, source_user_id, name,
        occupation, degree, company_url, reaction_type, c.platform, company_id) = 1
) ANTI JOIN lead_list ON profile_link = coalesce(link, '')
