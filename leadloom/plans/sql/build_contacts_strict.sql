SELECT profile_link, row_seq, source_user_id, name, occupation, degree, post_id, reaction_type, platform
FROM marked_reactions
WHERE is_first AND company_name IS NULL AND company_url IS NULL
