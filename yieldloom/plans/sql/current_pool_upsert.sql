SELECT lower(pool_id) AS pool_id, row_id, batch_id, symbol, token1_symbol,
       if(isfinite(liquidity), liquidity, NULL) AS liquidity,
       if(isfinite(volume_usd_24h), volume_usd_24h, NULL) AS volume_usd_24h,
       if(isfinite(final_apr), final_apr, NULL) AS final_apr,
       created_at, min(created_at) OVER (PARTITION BY lower(pool_id)) AS first_seen
FROM pool_metrics
WHERE pool_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(pool_id) ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1
