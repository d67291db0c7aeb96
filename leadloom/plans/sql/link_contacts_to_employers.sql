SELECT profile_link, occupation, employer, company_id, count(DISTINCT company_url) AS company_pages
FROM (
    SELECT DISTINCT profile_link, occupation,
        nullif(trim(regexp_extract(occupation, '( at | @ )([^|\t\n]*)', 2), WHITE_SPACE), '') AS employer
    FROM stored_contacts WHERE profile_link IS NOT NULL
) LEFT JOIN stored_companies ON company_id = lower(regexp_replace(employer, '[ ,.]', '', 'g'))
GROUP BY ALL
