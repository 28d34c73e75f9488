-- uses: source_items
SELECT DISTINCT business_date FROM source_items
