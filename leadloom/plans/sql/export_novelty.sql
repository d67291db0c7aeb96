SELECT export_date, count(*) AS total_rows, count(*) - count(reaction) AS keyless_rows,
    count(DISTINCT reaction) AS reactions,
    count(DISTINCT reaction) FILTER (export_date = reaction_since) AS new_reactions,
    count(DISTINCT reaction[1]) FILTER (export_date = profile_since) AS new_profiles,
    count(DISTINCT reaction[2]) FILTER (export_date = post_since) AS new_posts
FROM (
    SELECT *, min(export_date) OVER (PARTITION BY reaction) AS reaction_since,
        min(export_date) OVER (PARTITION BY reaction[1]) AS profile_since,
        min(export_date) OVER (PARTITION BY reaction[2]) AS post_since
    FROM (
        SELECT export_date, if(profile_link || post_url IS NULL, NULL, [profile_link, post_url]) AS reaction
        FROM engagements
    )
)
GROUP BY export_date
