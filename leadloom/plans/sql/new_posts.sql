SELECT post_url, platform, post_id, post_name FROM appended_rows WHERE target = 'posts'
