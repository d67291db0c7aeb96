SELECT file_id, verdict,
    if(verdict = 'ok', (SELECT count(*) - 1 FROM csv_records r WHERE r.file_id = f.file_id), NULL) AS records,
    if(verdict = 'ok', (SELECT count(*) FROM csv_records r WHERE r.file_id = f.file_id AND len(cells) < len(header)),
        NULL) AS short_records,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS duplicate_of
FROM csv_files f
