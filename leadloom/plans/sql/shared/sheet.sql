-- The first sheet row of each link.
SELECT link AS post_url, arg_min(id, link_seq) AS post_id, arg_min(post, link_seq) AS post_name
FROM post_links
GROUP BY link
