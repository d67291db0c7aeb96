WITH batch AS (
    SELECT *, 1 AS run_no FROM marked_reactions WHERE export_date = (SELECT min(export_date) FROM engagements)
    UNION ALL
    SELECT *, 3 AS run_no FROM marked_reactions
), company_rows AS (
    SELECT * FROM batch
    WHERE company_name || company_url || followers_count IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY run_no, company_url)
), offered AS (
    SELECT run_no, 'contacts' AS target, source_user_id, name, occupation, profile_link, degree, company_url,
        post_id, reaction_type, platform, NULL::VARCHAR AS company_id
    FROM (SELECT * FROM batch QUALIFY row_seq = min(row_seq) OVER (PARTITION BY run_no, profile_link))
    ANTI JOIN company_rows USING (run_no, row_seq)
    UNION ALL BY NAME
    SELECT run_no, 'companies' AS target, slug AS company_id, company_name, company_url, followers_count
    FROM company_rows
    UNION ALL BY NAME
    SELECT DISTINCT run_no, 'posts' AS target, post_url, platform, post_id, post_name FROM batch
    UNION ALL BY NAME
    SELECT 2 AS run_no, 'contacts' AS target, * FROM stored_contacts
    UNION ALL BY NAME
    SELECT 2 AS run_no, 'companies' AS target, * FROM stored_companies
    UNION ALL BY NAME
    SELECT 2 AS run_no, 'posts' AS target, * FROM stored_posts
)
SELECT * EXCLUDE (run_no) REPLACE (nullif(platform, '') AS platform)
FROM offered
QUALIFY run_no < 3 OR if(target = 'companies', company_id, coalesce(profile_link, post_url)) IS NULL
    OR min(run_no) OVER (PARTITION BY target, if(target = 'companies', company_id, coalesce(profile_link, post_url))) = 3
