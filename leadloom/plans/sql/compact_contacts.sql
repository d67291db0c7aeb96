SELECT * EXCLUDE (cells), count(*) OVER person AS merged_rows
FROM (SELECT *, list_value(*COLUMNS(*)) AS cells FROM stored_contacts)
WINDOW person AS (PARTITION BY if(profile_link IS NULL, cells, [profile_link]))
QUALIFY row_number() OVER (person ORDER BY list_count(cells) DESC, source_user_id, name, occupation, degree,
    company_url, post_id, reaction_type, platform, company_id) = 1
