SELECT company_id, company_url, count(*) OVER (PARTITION BY company_id) AS pages,
    EXISTS (FROM stored_companies s WHERE s.company_id = p.company_id AND s.company_url = p.company_url) AS is_stored,
    company_id IN (SELECT company_id FROM stored_companies)
        AND NOT EXISTS (FROM stored_companies s WHERE s.company_id = p.company_id AND s.company_url = p.company_url)
        AS shut_out
FROM (
    SELECT company_id, company_url FROM stored_companies
    UNION SELECT slug, company_url FROM marked_reactions WHERE is_company
) p
QUALIFY pages > 1
