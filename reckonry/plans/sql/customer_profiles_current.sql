-- uses: latest_versions
SELECT aggregate_id AS customer_id, sequence,
    body ->> '$.state.kyc_status' AS kyc_status,
    CASE (body -> '$.state.consent_marketing')::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false
    END AS consent_marketing,
    CASE (body -> '$.state.consent_data_sharing')::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false
    END AS consent_data_sharing,
    body ->> '$.state.city' AS city,
    last_event_type, last_loaded_at
FROM latest_versions
WHERE business_unit = 'customer' AND topic = 'customer.profile.events'
