WITH centred AS (
  SELECT row_id, asset_id, timezone('UTC', created_at)::DATE AS day, price_usdt,
         median(price_usdt) OVER (PARTITION BY asset_id, day) AS median_price
  FROM asset_prices
  WHERE asset_id IS NOT NULL AND isfinite(price_usdt)
  QUALIFY count(*) OVER (PARTITION BY asset_id, day) >= 5
)
SELECT *, median(abs(price_usdt - median_price)) OVER (PARTITION BY asset_id, day) AS mad
FROM centred
QUALIFY abs(price_usdt - median_price) > greatest(6 * mad, 0.05 * abs(median_price))
