SELECT 'new_contacts' AS figure, count(*) AS rows FROM appended_rows WHERE target = 'contacts'
UNION ALL SELECT 'new_companies', count(*) FROM appended_rows WHERE target = 'companies'
UNION ALL SELECT 'new_posts', count(*) FROM appended_rows WHERE target = 'posts'
UNION ALL SELECT 'crm_entries', count(*) FROM lead_list
UNION ALL SELECT 'leads_not_in_crm', count(*) FROM unlisted_leads
