WITH loads AS (
    SELECT 'contacts' AS target, count(*) AS first_run, count(*) - count(profile_link) AS rerun
    FROM marked_reactions WHERE is_first AND NOT is_company
    UNION ALL
    SELECT 'companies', count(*), 0 FROM marked_reactions WHERE is_company
    UNION ALL
    SELECT 'posts', count(*), count(*) - count(post_url) FROM marked_reactions WHERE is_post
)
SELECT 1 AS run_no, target, first_run AS rows_loaded, first_run AS rows_stored FROM loads
UNION ALL
SELECT 2, target, rerun, first_run + rerun FROM loads
