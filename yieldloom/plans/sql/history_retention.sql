SELECT * EXCLUDE (reason), if(reason = 'expired', 'archive', 'live') AS place, reason
FROM (
  SELECT *, CASE
    WHEN max(created_at) OVER (PARTITION BY fact_table, batch_id) >= TIMESTAMPTZ '2025-03-09 23:00:00Z' THEN 'recent'
    WHEN batch_id = first(batch_id) OVER (PARTITION BY fact_table ORDER BY created_at DESC, batch_id DESC)
      OR fact_table IN ('site_metrics', 'staking_assets') AND batch_id IN (SELECT batch_id FROM {{site_staking_join}})
      THEN 'current'
    WHEN fact_table = 'site_metrics' AND row_id IN (SELECT row_id FROM {{latest_yield_per_asset}})
      OR fact_table = 'staking_assets' AND row_id IN (SELECT row_id FROM {{latest_price_per_symbol}})
      THEN 'last_known'
    ELSE 'expired'
  END AS reason
  FROM {{fact_stamps}}
)
