SELECT post_url, platform, post_id, post_name FROM marked_reactions WHERE is_post
