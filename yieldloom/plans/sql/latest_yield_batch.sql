SELECT * FROM asset_yields
WHERE batch_id = (SELECT batch_id FROM asset_yields ORDER BY created_at DESC, batch_id DESC LIMIT 1)
