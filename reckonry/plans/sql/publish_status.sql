-- uses: gated_days internal_gate partner_gate
SELECT business_date,
    if(late_units = [], 'FINAL', 'PROVISIONAL') AS analyst_status,
    if(late_units || late_vendors = [], 'FINAL', 'PROVISIONAL') AS finance_status,
    late_units, late_vendors
FROM (
    SELECT business_date,
        coalesce(list(business_unit ORDER BY business_unit) FILTER (NOT is_complete), []) late_units
    FROM internal_gate
    GROUP BY business_date
)
JOIN (
    SELECT business_date,
        coalesce(list(vendor ORDER BY vendor) FILTER (gate_state != 'READY'), []) late_vendors
    FROM gated_days
    LEFT JOIN partner_gate USING (business_date)
    GROUP BY business_date
) USING (business_date)
