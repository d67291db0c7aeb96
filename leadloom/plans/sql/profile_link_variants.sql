SELECT *, count(*) OVER (PARTITION BY canonical) AS spellings,
    first_value(profile_link) OVER (PARTITION BY canonical ORDER BY uses DESC, profile_link) AS preferred_link
FROM (
    SELECT profile_link,
        rtrim(regexp_replace(regexp_replace(regexp_replace(lower(trim(profile_link, WHITE_SPACE)),
            '(?s)[?#].*', ''), '^https?://', ''), '^www\.', ''), '/') AS canonical,
        count(*) AS uses
    FROM (SELECT profile_link FROM engagements UNION ALL SELECT profile_link FROM stored_contacts)
    GROUP BY profile_link
)
WHERE canonical <> ''
QUALIFY spellings > 1
