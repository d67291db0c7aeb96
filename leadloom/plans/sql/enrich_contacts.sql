SELECT * EXCLUDE (outcome)
FROM (SELECT vid, string_split(props['email'], '@')[2] AS domain FROM lead_list) LEFT JOIN organizations USING (domain)
