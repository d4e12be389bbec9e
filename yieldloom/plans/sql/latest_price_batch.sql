SELECT * FROM asset_prices
WHERE batch_id = (SELECT batch_id FROM asset_prices ORDER BY created_at DESC, batch_id DESC LIMIT 1)
