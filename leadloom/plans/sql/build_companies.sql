SELECT company_url, slug AS company_id, company_name, followers_count, row_seq FROM marked_reactions WHERE is_company
