SELECT company_id, company_name, company_url, followers_count FROM appended_rows WHERE target = 'companies'
