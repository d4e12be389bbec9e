SELECT lower(symbol) AS price_key, floor(epoch(created_at) / 3600)::BIGINT AS hour, price_usdt
FROM asset_prices
WHERE symbol <> '' AND isfinite(price_usdt) AND price_usdt > 0
QUALIFY row_number() OVER (PARTITION BY price_key, hour ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1
