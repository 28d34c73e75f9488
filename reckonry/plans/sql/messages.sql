-- The rows of all event tables. body is the payload if that is a JSON object, else null.
SELECT *,
    CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
FROM (
    SELECT 'lending' AS business_unit, * FROM lending_events
    UNION ALL BY NAME SELECT 'insurance' AS business_unit, * FROM insurance_events
    UNION ALL BY NAME SELECT 'recharge' AS business_unit, * FROM recharge_events
    UNION ALL BY NAME SELECT 'customer' AS business_unit, * FROM customer_events
)
