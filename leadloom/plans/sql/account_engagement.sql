SELECT domain, count(DISTINCT vid) AS contacts, count(DISTINCT vid) FILTER (lead_stage = 'won') AS won,
    count(DISTINCT (profile_link, post_url)) FILTER (post_url IS NOT NULL) AS reactions,
    count(DISTINCT profile_link) AS reacting_profiles, count(DISTINCT post_url) AS posts, company_name, total_funding
FROM (
    SELECT vid, link, props['lead_stage'] AS lead_stage, lower(trim(domain, WHITE_SPACE)) AS domain
    FROM current_contacts
)
LEFT JOIN (SELECT DISTINCT profile_link, post_url FROM engagements WHERE post_url IS NOT NULL) ON profile_link = link
LEFT JOIN organizations USING (domain)
WHERE domain <> ''
GROUP BY ALL
