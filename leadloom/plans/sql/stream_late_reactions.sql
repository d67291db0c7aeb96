SELECT row_seq, export_date, post_url, scraped_at, cutoff
FROM engagements JOIN (
    SELECT export_date,
        (SELECT max(scraped_at) FROM engagements WHERE export_date < exports.export_date) - INTERVAL 3 DAY AS cutoff
    FROM (SELECT DISTINCT export_date FROM engagements) AS exports
) USING (export_date)
WHERE scraped_at < cutoff
