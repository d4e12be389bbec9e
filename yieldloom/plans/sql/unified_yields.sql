SELECT source, u.row_id, chain, batch_id, symbol, token1_symbol,
       TRY_CAST(farm_apy AS DECIMAL(38, 18)) AS farm_apy,
       TRY_CAST(pool_apy AS DECIMAL(38, 18)) AS pool_apy,
       TRY_CAST(apy AS DECIMAL(38, 18)) AS apy,
       TRY_CAST(tvl AS DECIMAL(38, 18)) AS tvl,
       TRY_CAST(volume AS DECIMAL(38, 18)) AS volume,
       tx, price, created_at
FROM (
  SELECT 'hydration_data' AS source, 'hydration' AS chain, row_id, batch_id, created_at, symbol,
         NULL::VARCHAR AS token1_symbol, farm_apr::VARCHAR AS farm_apy, pool_apr::VARCHAR AS pool_apy,
         total_apr::VARCHAR AS apy, tvl_usd::VARCHAR AS tvl, volume_usd::VARCHAR AS volume, NULL::BIGINT AS tx
  FROM {{latest_yield_batch}}
  UNION ALL
  SELECT 'pool_data', 'moonbeam', row_id, batch_id, created_at, symbol, token1_symbol,
         farming_apr::VARCHAR, pools_apr::VARCHAR, final_apr::VARCHAR, NULL, volume_usd_24h::VARCHAR, tx_count
  FROM {{latest_pool_batch}}
  UNION ALL
  SELECT 'Bifrost_site_table', 'bifrost', row_id, batch_id, created_at, asset, NULL,
         apy_reward::VARCHAR, apy_base::VARCHAR, total_apy::VARCHAR, tvl::VARCHAR, NULL, NULL
  FROM {{latest_yield_per_asset}}
) u
LEFT JOIN {{price_precedence}} p ON price_key = if(chain = 'moonbeam', NULL, lower(symbol))
