-- DuckDB's edit distance counts bytes, so one edit is spelled out as "equal but for the place `cut`".
SELECT company_id, domain, company_name AS organization_name, org_slug, (company_id <> org_slug)::INT AS distance
FROM (SELECT DISTINCT company_id FROM stored_companies WHERE company_id <> '')
JOIN (SELECT *, lower(regexp_replace(trim(company_name, WHITE_SPACE), '[ ,.]', '', 'g')) AS org_slug FROM organizations)
    ON left(company_id, 2) = left(org_slug, 2) OR right(company_id, 2) = right(org_slug, 2)
WHERE company_id = org_slug OR least(length(company_id), length(org_slug)) >= 6 AND len(list_filter(
    range(length(company_id) + 1),
    lambda cut: left(company_id, cut) = left(org_slug, cut) AND (
        substr(company_id, cut + 2) IN (substr(org_slug, cut + 1), substr(org_slug, cut + 2))
        OR substr(company_id, cut + 1) = substr(org_slug, cut + 2)))) > 0
