SELECT row_id, asset, apy_base, apy_reward, coalesce(apy, apy_base + apy_reward)::DECIMAL(21, 6) AS total_apy,
       tvl, batch_id, created_at
FROM site_metrics
WHERE lower(asset) NOT IN ('tvl', 'addresses', 'revenue', 'bncprice')
  AND coalesce(apy, apy_base, apy_reward) IS NOT NULL
QUALIFY rank() OVER (PARTITION BY lower(strip_accents(asset)) ORDER BY created_at DESC, batch_id DESC) = 1
