WITH lost AS (
    SELECT vid, link AS profile_link, min(o.snapshot_date) AS lost_since
    FROM current_contacts c JOIN stage_observations o USING (vid)
    WHERE props['lead_stage'] = 'lost' AND NOT EXISTS (
        FROM stage_observations later
        WHERE later.vid = o.vid AND later.snapshot_date >= o.snapshot_date AND later.lead_stage <> 'lost')
    GROUP BY ALL
)
SELECT vid, profile_link, lost_since, count(*) AS posts_since, max(first_at) AS last_reacted_at
FROM lost JOIN touches USING (profile_link)
WHERE first_at::DATE > lost_since
GROUP BY ALL
