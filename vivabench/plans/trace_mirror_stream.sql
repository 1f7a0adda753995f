SELECT observation_id, export_id, trace_id, parent_id, conversation_id, updated_at, started_at, ended_at, body
FROM trace_observations
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY updated_at DESC, export_id DESC) = 1
