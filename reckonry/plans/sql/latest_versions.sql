-- uses: readable_messages
-- The winning event of every entity.
SELECT *, event_type AS last_event_type, _loaded_at AS last_loaded_at
FROM readable_messages
WHERE copy_in_topic = 1
QUALIFY row_number() OVER (
    PARTITION BY business_unit, topic, aggregate_id
    ORDER BY sequence DESC, _loaded_at, event_id DESC
) = 1
