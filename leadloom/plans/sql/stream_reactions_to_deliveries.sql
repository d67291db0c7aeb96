SELECT DISTINCT row_seq, attempt_id, profile_link, post_url, scraped_at, sent_at
FROM engagements JOIN delivery_log USING (profile_link)
WHERE status = 201 AND sent_at BETWEEN scraped_at AND scraped_at + INTERVAL 7 DAY
