SELECT 'site_metrics' AS fact_table, row_id, batch_id, asset AS symbol, created_at FROM site_metrics
UNION ALL SELECT 'staking_assets', row_id, batch_id, symbol, created_at FROM staking_assets
UNION ALL SELECT 'asset_yields', row_id, batch_id, symbol, created_at FROM asset_yields
UNION ALL SELECT 'asset_prices', row_id, batch_id, symbol, created_at FROM asset_prices
UNION ALL SELECT 'pool_metrics', row_id, batch_id, symbol, created_at FROM pool_metrics
