SELECT profile_link,
    coalesce(split_part(name, ' ', 1), '') AS firstname,
    coalesce(regexp_extract(name, '(?s) (.*)', 1), '') AS lastname,
    occupation AS jobtitle, reaction_type, post_id,
    (SELECT min(post_name) FROM marked_reactions other WHERE other.post_id = r.post_id) AS post_name
FROM marked_reactions r ANTI JOIN lead_list ON profile_link = coalesce(link, '')
WHERE is_first AND NOT is_company
