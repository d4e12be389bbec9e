SELECT s.row_id AS site_row_id, k.row_id AS staking_row_id, s.batch_id, asset, tvl, apy, apy_base, apy_reward, price
FROM site_metrics s
LEFT JOIN staking_assets k ON k.batch_id = s.batch_id AND lower(strip_accents(symbol)) = lower(strip_accents(asset))
WHERE s.batch_id = (
  SELECT batch_id FROM site_metrics WHERE batch_id IN (SELECT batch_id FROM staking_assets)
  ORDER BY created_at DESC, batch_id DESC LIMIT 1
)
