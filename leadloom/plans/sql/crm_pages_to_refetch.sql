SELECT e.listing_id, e.next_offset AS request_offset, count(p.page_id) AS failed_attempts,
    first(p.status ORDER BY p.page_id DESC) AS last_status
FROM (SELECT listing_id, next_offset FROM pages UNION SELECT listing_id, NULL FROM pages) e
LEFT JOIN pages p ON p.listing_id = e.listing_id AND p.request_offset IS NOT DISTINCT FROM e.next_offset
GROUP BY e.listing_id, e.next_offset
HAVING count(p.page) = 0
