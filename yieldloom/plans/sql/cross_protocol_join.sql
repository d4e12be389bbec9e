SELECT s.row_id AS site_row_id, y.row_id AS yield_row_id, asset, tvl, apy, apy_base, apy_reward,
       asset_id, symbol, farm_apr, pool_apr, total_apr, tvl_usd, volume_usd
FROM {{latest_site_batch}} s
JOIN {{finite_yields}} y ON lower(strip_accents(symbol)) = lower(strip_accents(asset))
WHERE y.row_id IN (SELECT row_id FROM {{latest_yield_batch}})
