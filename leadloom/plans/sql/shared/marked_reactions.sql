-- Reactions with their post, their slug, and marks on the rows that an ingest of the whole export chooses.
SELECT *, 'LinkedIn' AS platform,
    lower(regexp_replace(trim(company_name, WHITE_SPACE), '[ ,.]', '', 'g')) AS slug,
    coalesce(row_seq = min(row_seq) FILTER (company_name || company_url || followers_count IS NOT NULL)
        OVER (PARTITION BY company_url), false) AS is_company,
    row_seq = min(row_seq) OVER (PARTITION BY profile_link) AS is_first,
    row_seq = min(row_seq) OVER (PARTITION BY post_url) AS is_post
FROM engagements LEFT JOIN sheet USING (post_url)
