-- Each CSV export with its header and verdict.
SELECT file_id, content, header.cells AS header,
    CASE WHEN header.cells IS NULL THEN 'empty'
        WHEN len(regexp_extract_all(content, '"')) % 2 = 1 THEN 'open_quote'
        WHEN NOT list_has_all(header.cells, ['sourceUserId', 'name', 'occupation', 'profileLink', 'degree',
            'reactionType', 'postUrl', 'companyName', 'companyUrl', 'followersCount']) THEN 'missing_columns'
        WHEN longest > len(header.cells) THEN 'long_record'
        ELSE 'ok' END AS verdict
FROM export_files
LEFT JOIN (SELECT * FROM csv_records WHERE record_no = 0) AS header USING (file_id)
LEFT JOIN (SELECT file_id, max(len(cells)) AS longest FROM csv_records GROUP BY file_id) USING (file_id)
