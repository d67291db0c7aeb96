WITH expected AS (
    SELECT listing_id, next_offset FROM pages UNION SELECT listing_id, NULL FROM pages
), missing AS (
    SELECT listing_id, count(*) AS gaps
    FROM expected e ANTI JOIN (SELECT * FROM pages WHERE readable) p
        ON p.listing_id = e.listing_id AND p.request_offset IS NOT DISTINCT FROM e.next_offset
    GROUP BY listing_id
)
SELECT listing_id, count(*) AS landed_pages, count(page) AS readable_pages, sum(len(listed))::BIGINT AS entries,
    coalesce(gaps, 0) AS missing_pages, gaps IS NULL AS complete
FROM pages LEFT JOIN missing USING (listing_id)
GROUP BY listing_id, gaps
