SELECT row_id, batch_id, created_at, asset_id, symbol,
       if(isfinite(farm_apr), farm_apr, NULL) AS farm_apr,
       if(isfinite(pool_apr), pool_apr, NULL) AS pool_apr,
       if(isfinite(total_apr), total_apr, NULL) AS total_apr,
       if(isfinite(tvl_usd), tvl_usd, NULL) AS tvl_usd,
       if(isfinite(volume_usd), volume_usd, NULL) AS volume_usd
FROM asset_yields
