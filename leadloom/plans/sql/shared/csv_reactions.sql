-- The data records of sound CSV exports, bound by header name.
SELECT file_id, record_no,
    texts[list_position(header, 'sourceUserId')] AS source_user_id,
    texts[list_position(header, 'name')] AS name,
    texts[list_position(header, 'occupation')] AS occupation,
    texts[list_position(header, 'profileLink')] AS profile_link,
    texts[list_position(header, 'degree')] AS degree,
    texts[list_position(header, 'reactionType')] AS reaction_type,
    texts[list_position(header, 'postUrl')] AS post_url,
    texts[list_position(header, 'companyName')] AS company_name,
    texts[list_position(header, 'companyUrl')] AS company_url,
    texts[list_position(header, 'followersCount')] AS followers_count
FROM (
    SELECT *, list_transform(cells, lambda cell: if(cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
        '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
        NULL, cell)) AS texts
    FROM csv_records JOIN csv_files USING (file_id)
    WHERE verdict = 'ok' AND record_no > 0
)
