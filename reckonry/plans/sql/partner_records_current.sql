-- uses: partner_record_history gateway_settlements
SELECT * EXCLUDE (payout_id, payout_net_paise) FROM gateway_settlements
UNION ALL BY NAME
SELECT * EXCLUDE (valid_from, valid_to), valid_from AS snapshot_date
FROM partner_record_history
WHERE valid_to IS NULL
