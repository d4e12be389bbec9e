WITH book AS {{price_precedence}},
priced AS (
  SELECT p.*, a.price::VARCHAR::DOUBLE AS price0, b.price::VARCHAR::DOUBLE AS price1,
         amount_token0 * price0 + amount_token1 * price1 AS worth
  FROM {{latest_pool_batch}} p
  LEFT JOIN book a ON a.price_key = lower(symbol)
  LEFT JOIN book b ON b.price_key = lower(token1_symbol)
)
SELECT row_id, pool_id, symbol, token1_symbol, price0, price1, if(isfinite(worth), worth, NULL) AS tvl_usd,
       if(tvl_usd > 0 AND isfinite(fees_usd_24h), fees_usd_24h * 365 / tvl_usd * 100, NULL) AS fee_apr
FROM priced
