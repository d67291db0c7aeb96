SELECT source_user_id, name, occupation, profile_link, degree, company_url, post_id, reaction_type, platform, company_id
FROM appended_rows
WHERE target = 'contacts'
