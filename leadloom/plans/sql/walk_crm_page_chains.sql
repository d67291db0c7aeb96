WITH RECURSIVE kept AS (
    SELECT listing_id, page_id, request_offset, next_offset, len(listed) AS size FROM pages WHERE readable
    QUALIFY page_id = min(page_id) OVER (PARTITION BY listing_id, request_offset)
), walk AS (
    SELECT listing_id, page_id, next_offset, size AS so_far, [page_id] AS visited FROM kept WHERE request_offset IS NULL
    UNION ALL
    SELECT k.listing_id, k.page_id, k.next_offset, so_far + size, list_append(visited, k.page_id)
    FROM walk w JOIN kept k ON k.listing_id = w.listing_id AND k.request_offset = w.next_offset
    WHERE NOT list_contains(visited, k.page_id)
)
SELECT w.listing_id, len(visited)::INT AS step, w.page_id, so_far AS entries_so_far,
    CASE WHEN w.next_offset IS NULL THEN 'done' WHEN k.page_id IS NULL THEN 'gap'
        WHEN list_contains(visited, k.page_id) THEN 'loop' END AS ending
FROM walk w LEFT JOIN kept k ON k.listing_id = w.listing_id AND k.request_offset = w.next_offset
