SELECT page_id, entry_no, property, vid,
    if(json_exists(cell, '$.value'), cell ->> '$.value', cell ->> '$') AS property_value
FROM (
    SELECT *, unnest(json_keys(entry, '$.properties')) AS property,
        unnest(json_extract(entry, '$.properties.*')) AS cell
    FROM raw_entries
    WHERE on_lead_list AND json_type(entry, '$.properties') = 'OBJECT'
)
