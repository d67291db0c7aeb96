SELECT profile_link AS hs_linkedin_url, profile_link AS lead_profile_url, profile_link AS pb_linkedin_profile_url,
    coalesce(split_part(name, ' ', 1), '') AS firstname,
    coalesce(regexp_extract(name, '(?s) (.*)', 1), '') AS lastname,
    occupation AS jobtitle, post_id, post_name, reaction_type, platform,
    coalesce(company_id, '') AS company_id, coalesce(source_user_id, '') AS phantombuster_source_user_id,
    if(profile_link IS NULL OR firstname = '', 400, 201) AS status, status = 201 AS ok, if(ok, NULL, 'invalid') AS error
FROM unlisted_leads
