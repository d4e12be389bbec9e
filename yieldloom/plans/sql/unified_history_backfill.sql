WITH every_site AS (FROM site_metrics), every_staking AS (FROM staking_assets), every_yield AS (FROM asset_yields),
     every_price AS (FROM asset_prices), every_pool AS (FROM pool_metrics),
days AS (
  SELECT DISTINCT timezone('UTC', created_at)::DATE AS as_of_day
  FROM (
    SELECT created_at FROM every_site UNION SELECT created_at FROM every_staking
    UNION SELECT created_at FROM every_yield UNION SELECT created_at FROM every_price
    UNION SELECT created_at FROM every_pool
  )
)
SELECT * FROM days, LATERAL (
  WITH site_metrics AS (FROM every_site WHERE timezone('UTC', created_at)::DATE <= as_of_day),
       staking_assets AS (FROM every_staking WHERE timezone('UTC', created_at)::DATE <= as_of_day),
       asset_yields AS (FROM every_yield WHERE timezone('UTC', created_at)::DATE <= as_of_day),
       asset_prices AS (FROM every_price WHERE timezone('UTC', created_at)::DATE <= as_of_day),
       pool_metrics AS (FROM every_pool WHERE timezone('UTC', created_at)::DATE <= as_of_day)
  SELECT * FROM {{unified_yields}}
)
