-- The records of the CSV exports as lists of cells; the header is record 0.
SELECT file_id, record_no, list_transform(
    regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1),
    lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT file_id, list_filter(list_transform(
            regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*"?)+'),
            lambda line: regexp_replace(line, '\r$', '')), lambda line: line <> '') AS records
        FROM export_files
    )
)
