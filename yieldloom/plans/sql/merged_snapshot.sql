WITH records AS (
  SELECT 'bifrost_data' AS doc_key, row_number() OVER (ORDER BY site_row_id, staking_row_id) AS pos,
         MAP {'Asset': asset} AS texts,
         MAP {'tvl': tvl, 'apy': apy, 'apyBase': apy_base, 'apyReward': apy_reward, 'price': price}
           ::MAP(VARCHAR, DOUBLE) AS numbers
  FROM {{site_staking_join}}
  UNION ALL
  SELECT 'moonbeam_data', row_number() OVER (ORDER BY row_id),
         MAP {'token0_symbol': symbol, 'token1_symbol': token1_symbol},
         MAP {'amount_token0': amount_token0, 'amount_token1': amount_token1,
              'volume_usd_current': volume_usd_current, 'volume_usd_24h': volume_usd_24h,
              'pools_apr': pools_apr, 'farming_apr': farming_apr, 'final_apr': final_apr}
  FROM {{latest_pool_batch}}
  UNION ALL
  SELECT 'hydration_data', row_number() OVER (ORDER BY row_id), MAP {'asset_id': asset_id, 'symbol': symbol},
         MAP {'farm_apr': farm_apr, 'pool_apr': pool_apr, 'total_apr': total_apr,
              'tvl_usd': tvl_usd, 'volume_usd': volume_usd}
  FROM {{latest_yield_batch}}
  UNION ALL
  SELECT 'hydration_price_data', row_number() OVER (ORDER BY row_id), MAP {'asset_id': asset_id, 'symbol': symbol},
         MAP {'price_usdt': price_usdt}
  FROM {{latest_price_batch}}
  UNION ALL
  SELECT 'bifrost_hydration_data', row_number() OVER (ORDER BY site_row_id, yield_row_id),
         MAP {'Asset': asset, 'Hydration_asset_id': asset_id, 'Hydration_symbol': symbol},
         MAP {'Bifrost_tvl': tvl::DOUBLE, 'Bifrost_apy': apy, 'Bifrost_apyBase': apy_base,
              'Bifrost_apyReward': apy_reward, 'Hydration_farm_apr': farm_apr, 'Hydration_pool_apr': pool_apr,
              'Hydration_total_apr': total_apr, 'Hydration_tvl_usd': tvl_usd, 'Hydration_volume_usd': volume_usd}
  FROM {{cross_protocol_join}}
),
stamps AS (
  SELECT COLUMNS('batch_id')::VARCHAR, strftime(timezone('UTC', COLUMNS('created_at')), '%Y-%m-%dT%H:%M:%S')
  FROM {{source_metadata}}
)
SELECT doc_key, 0::BIGINT AS pos, '' AS field, text_value, NULL::DOUBLE AS number_value
FROM stamps UNPIVOT INCLUDE NULLS (text_value FOR doc_key IN (COLUMNS(*)))
UNION ALL
SELECT doc_key, pos, entry.key, entry.value, NULL
FROM (SELECT doc_key, pos, unnest(map_entries(texts)) AS entry FROM records)
UNION ALL
SELECT doc_key, pos, entry.key, NULL, if(isfinite(entry.value), entry.value, NULL)
FROM (SELECT doc_key, pos, unnest(map_entries(numbers)) AS entry FROM records)
