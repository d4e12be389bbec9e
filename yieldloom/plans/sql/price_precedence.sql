WITH from_feed AS (
  SELECT lower(symbol) AS price_key, TRY_CAST(price_usdt::VARCHAR AS DECIMAL(38, 18)) AS price,
         'primary' AS origin, row_id
  FROM {{latest_price_batch}}
  WHERE symbol <> '' AND isfinite(price_usdt)
  QUALIFY row_number() OVER (PARTITION BY lower(symbol) ORDER BY row_id DESC) = 1
)
SELECT * FROM from_feed
UNION ALL
SELECT lower(symbol), price::DECIMAL(38, 18), 'fallback', row_id
FROM {{latest_price_per_symbol}}
WHERE symbol <> '' AND lower(symbol) NOT IN (SELECT price_key FROM from_feed)
QUALIFY row_number() OVER (PARTITION BY lower(symbol) ORDER BY row_id) = 1
