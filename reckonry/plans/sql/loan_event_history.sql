-- uses: stage_events
SELECT DISTINCT ON (event_id)
    event_id, event_type, aggregate_id AS loan_id, sequence, event_time_utc, loaded_at,
    customer_id, lender_id, amount_paise, payment_ref, installment_no, data_json, state_json,
    topic, kafka_partition, kafka_offset
FROM stage_events
WHERE topic = 'lending.loan.events'
ORDER BY loaded_at, kafka_offset, file_name, file_row
