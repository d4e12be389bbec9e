WITH known AS (
  SELECT asset_id, floor(epoch(created_at) / 3600)::BIGINT AS hour, price_usdt
  FROM asset_prices
  WHERE asset_id IS NOT NULL AND isfinite(price_usdt) AND price_usdt > 0
  QUALIFY row_number() OVER (PARTITION BY asset_id, hour ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1
),
grid AS (SELECT asset_id, unnest(generate_series(min(hour), max(hour))) AS hour FROM known GROUP BY asset_id)
SELECT grid.asset_id, to_timestamp(grid.hour * 3600) AS hour_start, price_usdt,
       (grid.hour - known.hour)::INT AS hours_stale
FROM grid ASOF JOIN known ON grid.asset_id = known.asset_id AND grid.hour >= known.hour
