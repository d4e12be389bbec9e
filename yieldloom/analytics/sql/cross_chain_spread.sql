WITH daily AS (
  SELECT *, timezone('UTC', created_at)::DATE AS day
  FROM (
    SELECT true AS staked, lower(asset) AS symbol_key, created_at, batch_id, row_id,
           coalesce(apy, apy_base + apy_reward)::DOUBLE AS rate
    FROM site_metrics WHERE lower(asset) NOT IN ('tvl', 'addresses', 'revenue', 'bncprice')
    UNION ALL
    SELECT false, lower(symbol), created_at, batch_id, row_id, total_apr FROM asset_yields
  )
  WHERE symbol_key <> '' AND isfinite(rate)
  QUALIFY row_number() OVER (
    PARTITION BY staked, symbol_key, day ORDER BY created_at DESC, batch_id DESC, row_id DESC
  ) = 1
)
SELECT symbol_key, day, max(rate) FILTER (staked) AS staking_apy, max(rate) FILTER (NOT staked) AS farm_apr,
       farm_apr - staking_apy AS spread, ['staking', 'equal', 'farm'][sign(spread) + 2] AS better
FROM daily
GROUP BY symbol_key, day
HAVING count(*) = 2
