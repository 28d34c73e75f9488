-- uses: readable_messages
SELECT business_unit, topic, aggregate_id, len(carried) AS events,
    list_max(carried) AS max_sequence, len(missing) AS missing_sequences,
    list_min(missing) AS first_missing, len(reused) AS reused_sequences
FROM (
    SELECT *,
        [n FOR n IN generate_series(1, list_max(carried)) IF NOT list_contains(carried, n)] missing,
        list_distinct([n FOR n, place IN carried IF list_position(carried, n) < place]) reused
    FROM (
        SELECT business_unit, topic, aggregate_id, list(sequence) AS carried
        FROM readable_messages
        WHERE copy_in_table = 1
        GROUP BY business_unit, topic, aggregate_id
    )
)
WHERE len(missing) + len(reused) > 0
