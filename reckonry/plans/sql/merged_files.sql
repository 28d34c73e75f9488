-- uses: sending_verdicts
SELECT vendor, snapshot_date, true AS is_approved FROM sending_verdicts WHERE status = 'MERGED'
