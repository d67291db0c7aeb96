WITH batch AS (
    SELECT * FROM marked_reactions
), company_rows AS (
    SELECT * FROM batch
    WHERE company_name || company_url || followers_count IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY export_date, company_url)
), chosen AS (
    SELECT export_date, 'contacts' AS target, source_user_id, name, occupation, profile_link, degree, company_url,
        post_id, reaction_type, platform, NULL::VARCHAR AS company_id
    FROM (SELECT * FROM batch QUALIFY row_seq = min(row_seq) OVER (PARTITION BY export_date, profile_link))
    ANTI JOIN stored_contacts USING (profile_link)
    WHERE row_seq NOT IN (SELECT row_seq FROM company_rows)
    UNION ALL BY NAME
    SELECT export_date, 'companies' AS target, slug AS company_id, company_name, company_url, followers_count
    FROM company_rows
    WHERE slug NOT IN (SELECT company_id FROM stored_companies)
    UNION ALL BY NAME
    SELECT DISTINCT export_date, 'posts' AS target, post_url, platform, post_id, post_name
    FROM batch ANTI JOIN stored_posts USING (post_url)
)
SELECT * FROM chosen
QUALIFY coalesce(profile_link, company_id, post_url) IS NULL
    OR export_date = min(export_date) OVER (PARTITION BY profile_link, company_id, post_url)
