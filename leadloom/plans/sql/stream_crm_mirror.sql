SELECT vid, snapshot_date, page_id, props['email'] AS email, props['hs_linkedin_url'] AS hs_linkedin_url,
    props['jobtitle'] AS jobtitle, props['lead_stage'] AS lead_stage
FROM current_contacts
