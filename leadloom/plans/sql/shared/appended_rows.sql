-- What an ingest of the whole export appends.
SELECT 'contacts' AS target, source_user_id, name, occupation, profile_link, degree, company_url, post_id,
    reaction_type, platform, NULL::VARCHAR AS company_id
FROM marked_reactions ANTI JOIN stored_contacts USING (profile_link)
WHERE is_first AND NOT is_company
UNION ALL BY NAME
SELECT 'companies' AS target, slug AS company_id, company_name, company_url, followers_count
FROM marked_reactions
WHERE is_company AND slug NOT IN (SELECT company_id FROM stored_companies)
UNION ALL BY NAME
SELECT 'posts' AS target, post_url, platform, post_id, post_name
FROM marked_reactions ANTI JOIN stored_posts USING (post_url)
WHERE is_post
