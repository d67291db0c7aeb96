SELECT row_seq, link_seq, profile_link, post_url, id AS post_id, post AS post_name, 'LinkedIn' AS platform
FROM engagements LEFT JOIN post_links ON link = post_url
