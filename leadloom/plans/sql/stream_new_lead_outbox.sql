SELECT profile_link, row_seq, name, reaction_type, post_url, post_id, post_name
FROM (SELECT * FROM person_rows QUALIFY row_seq = min(row_seq) OVER (PARTITION BY profile_link))
LEFT JOIN sheet USING (post_url)
ANTI JOIN stored_contacts USING (profile_link)
ANTI JOIN lead_list ON link = profile_link
