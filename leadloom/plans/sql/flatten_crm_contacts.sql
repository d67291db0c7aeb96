SELECT page_id, entry_no, vid, props['firstname'] AS firstname, props['lastname'] AS lastname,
    props['email'] AS email, props['company'] AS company, props['createdate'] AS createdate,
    props['lead_stage'] AS lead_stage, props['lead_outreached'] AS lead_outreached,
    props['lead_profile_url'] AS lead_profile_url, props['latest_funding_date'] AS latest_funding_date,
    props['latest_funding_stage'] AS latest_funding_stage, props['total_funding'] AS total_funding,
    props['post_id'] AS post_id, props['post'] AS post
FROM entries
