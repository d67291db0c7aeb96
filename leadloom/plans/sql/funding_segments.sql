SELECT CASE grouping(latest_funding_stage, state) WHEN 0 THEN 'state' WHEN 1 THEN 'stage' ELSE 'all' END AS grain,
    latest_funding_stage, state, count(*) AS contacts, count(*) FILTER (props['lead_stage'] = 'won') AS won,
    count(DISTINCT domain) AS organizations, sum(total_funding) FILTER (number = 1) AS total_funding
FROM (SELECT *, row_number() OVER (PARTITION BY domain) AS number FROM current_contacts)
JOIN organizations USING (domain)
WHERE outcome = 'found'
GROUP BY ROLLUP (latest_funding_stage, state)
HAVING count(*) > 0
