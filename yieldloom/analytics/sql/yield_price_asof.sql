WITH quotes AS (
  SELECT lower(symbol) AS price_key, created_at AS priced_at, row_id AS price_row_id, price_usdt
  FROM asset_prices
  WHERE symbol <> '' AND isfinite(price_usdt)
  QUALIFY row_number() OVER (PARTITION BY price_key, created_at ORDER BY batch_id DESC, row_id DESC) = 1
)
SELECT row_id, symbol, created_at, price_row_id, price_usdt,
       (epoch_us(created_at) - epoch_us(priced_at)) // 1000000 AS price_age_seconds,
       if(price_usdt > 0 AND isfinite(tvl_usd), tvl_usd / price_usdt, NULL) AS tvl_tokens
FROM asset_yields ASOF LEFT JOIN quotes ON lower(symbol) = price_key AND created_at >= priced_at
