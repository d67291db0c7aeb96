WITH RECURSIVE arcs AS (
    SELECT 'person' AS kind, profile_link AS node, 'post' AS to_kind, post_url AS to_node FROM touches
    UNION ALL SELECT 'post', post_url, 'person', profile_link FROM touches
), scores AS (
    SELECT 0 AS step, count(*) OVER () AS nodes, kind, node, count(*) AS edges, 1 / count(*) OVER () AS score
    FROM arcs GROUP BY kind, node
    UNION ALL
    SELECT step + 1, nodes, to_kind, to_node, count(*), 0.15 / nodes + 0.85 * sum(score / edges)
    FROM scores JOIN arcs USING (kind, node) WHERE step < 10 GROUP BY step, nodes, to_kind, to_node
)
SELECT kind, node, edges, score FROM scores WHERE step = 10
