SELECT profile_link, row_seq, company_name, company_url,
    CASE WHEN company_url IS NULL THEN 'no_company_url' WHEN company_name IS NULL THEN 'no_company_name'
        WHEN followers_count IS NULL THEN 'no_followers' ELSE 'page_seen_before' END AS reason
FROM marked_reactions
WHERE is_first AND NOT is_company AND coalesce(company_name, company_url) IS NOT NULL
