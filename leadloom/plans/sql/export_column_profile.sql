SELECT export_date, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_cells,
    count(*) FILTER (cell <> trim(cell, WHITE_SPACE)) AS padded_cells, count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INT AS max_length
FROM engagements UNPIVOT INCLUDE NULLS (cell FOR column_name IN (source_user_id, name, occupation, profile_link,
    degree, reaction_type, post_url, company_name, company_url, followers_count))
GROUP BY ALL
