WITH RECURSIVE observed AS (
    SELECT lead_stage, lead(lead_stage) OVER (PARTITION BY vid ORDER BY snapshot_date) AS next_stage
    FROM stage_observations
), stages AS (
    SELECT lead_stage, count(next_stage) AS moves FROM observed GROUP BY lead_stage
), shares AS (
    SELECT lead_stage AS stage, next_stage, count(*) / moves AS share
    FROM observed JOIN stages USING (lead_stage)
    WHERE next_stage IS NOT NULL AND lead_stage NOT IN ('won', 'lost')
    GROUP BY lead_stage, next_stage, moves
), chances AS (
    SELECT lead_stage, moves, 0 AS step, lead_stage AS stage, 1::DOUBLE AS chance FROM stages
    UNION ALL
    SELECT lead_stage, moves, step + 1, coalesce(next_stage, stage), sum(chance * coalesce(share, 1))
    FROM chances LEFT JOIN shares USING (stage) WHERE step < 12 GROUP BY ALL
)
SELECT lead_stage, moves, sum(if(stage = 'won', chance, 0)) AS win_probability,
    sum(if(stage = 'lost', chance, 0)) AS loss_probability
FROM chances WHERE step = 12 GROUP BY ALL
