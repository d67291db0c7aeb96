SELECT domain, if(outcome IS NULL, 'never_fetched', 'no_organization') AS reason, count(*) AS entries,
    count(DISTINCT vid) AS contacts
FROM (SELECT vid, lower(trim(string_split(props['email'], '@')[2], WHITE_SPACE)) AS domain FROM lead_list)
LEFT JOIN organizations USING (domain)
WHERE domain <> '' AND outcome IS DISTINCT FROM 'found'
GROUP BY ALL
