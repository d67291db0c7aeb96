SELECT page_id, entry_no, vid, props['hs_linkedin_url'] AS hs_linkedin_url, props['email'] AS email FROM lead_list
