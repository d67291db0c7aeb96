-- The elements of `contacts` on readable pages.
SELECT *,
    CASE WHEN json_type(entry, '$.vid') IN ('BIGINT', 'UBIGINT') THEN try_cast(entry ->> '$.vid' AS BIGINT) END AS vid,
    list_id = '246' AND snapshot_date = (SELECT max(snapshot_date) FROM crm_pages WHERE list_id = '246') AS on_lead_list
FROM (
    SELECT list_id, snapshot_date, page_id, unnest(listed) AS entry, generate_subscripts(listed, 1)::INT AS entry_no
    FROM pages
)
