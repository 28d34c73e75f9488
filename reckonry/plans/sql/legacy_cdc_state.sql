SELECT mandate_id, lsn, row_image.*, changed_at, _loaded_at AS last_loaded_at
FROM (SELECT DISTINCT ON (mandate_id) * FROM legacy_changes ORDER BY lsn DESC, _loaded_at)
WHERE op != 'd'
