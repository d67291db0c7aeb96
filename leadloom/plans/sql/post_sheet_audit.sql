WITH listed AS (SELECT * FROM post_links WHERE link <> '')
SELECT link, issue, (SELECT count(*) FROM listed WHERE listed.link = found.link) AS sheet_rows,
    (SELECT count(*) FROM engagements WHERE post_url = found.link) AS reaction_rows
FROM (
    SELECT post_url AS link, 'unlisted' AS issue FROM engagements
    WHERE post_url IS NOT NULL AND post_url NOT IN (SELECT link FROM listed)
    UNION SELECT link, if(count(DISTINCT (post, id)) = 1, 'repeated_link', 'conflicting_link') FROM listed
        GROUP BY link HAVING count(*) > 1
    UNION SELECT link, 'blank_id' FROM listed WHERE id = ''
    UNION SELECT a.link, 'shared_id' FROM listed a SEMI JOIN listed b ON a.id = b.id AND a.link <> b.link
        WHERE a.id <> ''
) AS found
