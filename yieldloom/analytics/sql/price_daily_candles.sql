WITH candles AS (
  SELECT asset_id, timezone('UTC', created_at)::DATE AS day,
         first(price_usdt ORDER BY created_at, batch_id) AS open, max(price_usdt) AS high, min(price_usdt) AS low,
         last(price_usdt ORDER BY created_at, batch_id) AS close, count(*) AS n_prices
  FROM (
    SELECT * FROM asset_prices WHERE asset_id IS NOT NULL AND isfinite(price_usdt) AND price_usdt > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY asset_id, batch_id)
  )
  GROUP BY asset_id, day
)
SELECT *,
       close / (SELECT close FROM candles e WHERE e.asset_id = c.asset_id AND e.day = c.day - 1) - 1 AS day_return,
       1 - close / (SELECT max(close) FROM candles e WHERE e.asset_id = c.asset_id AND e.day <= c.day) AS drawdown
FROM candles c
