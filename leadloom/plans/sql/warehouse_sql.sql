SELECT c.*, p.post_name FROM stored_contacts c LEFT JOIN stored_posts p ON c.post_id = p.post_id
