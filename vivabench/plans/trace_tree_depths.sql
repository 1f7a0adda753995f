WITH RECURSIVE steps AS (
    SELECT observation_id, parent_id
    FROM trace_observations
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY updated_at DESC, export_id DESC) = 1
),
below_a_top AS (
    SELECT
        observation_id,
        CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS chain_state,
        observation_id AS top_id,
        0 AS depth
    FROM steps
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT observation_id FROM steps)
    UNION ALL
    SELECT steps.observation_id, chain_state, top_id, depth + 1
    FROM steps JOIN below_a_top ON steps.parent_id = below_a_top.observation_id
)
SELECT observation_id, coalesce(chain_state, 'cyclic') AS chain_state, top_id, depth
FROM steps LEFT JOIN below_a_top USING (observation_id)
