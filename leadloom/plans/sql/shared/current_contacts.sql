-- The last entry of each contact.
SELECT *, trim(props['hs_linkedin_url'], WHITE_SPACE) AS link, string_split(props['email'], '@')[2] AS domain
FROM entries
WHERE vid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY snapshot_date DESC, page_id DESC, entry_no DESC) = 1
