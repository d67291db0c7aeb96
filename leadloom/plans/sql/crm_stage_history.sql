SELECT vid, min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER (PARTITION BY vid ORDER BY min(snapshot_date)) AS valid_to,
    lead_stage, count(*) AS observations
FROM (
    SELECT *, row_number() OVER (PARTITION BY vid ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY vid, lead_stage ORDER BY snapshot_date) AS run
    FROM stage_observations
)
GROUP BY vid, lead_stage, run
