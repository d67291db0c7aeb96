SELECT source_user_id, name, occupation, profile_link, degree, company_url, post_id, reaction_type, platform,
    NULL::VARCHAR AS company_id, row_seq
FROM marked_reactions
WHERE is_first AND NOT is_company
