SELECT row_id, symbol, price, batch_id, created_at
FROM staking_assets
WHERE symbol IS NOT NULL AND price IS NOT NULL
QUALIFY rank() OVER (PARTITION BY lower(strip_accents(symbol)) ORDER BY created_at DESC, batch_id DESC) = 1
