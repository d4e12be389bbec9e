SELECT *,
       greatest(created_at_bifrost, created_at_moonbeam, created_at_hydration, created_at_hydration_price)
         AS combined_created_at
FROM (
  SELECT (SELECT max(batch_id) FROM {{latest_site_batch}}) AS batch_id_bifrost,
         (SELECT max(created_at) FROM site_metrics) AS created_at_bifrost,
         (SELECT max(batch_id) FROM {{latest_pool_batch}}) AS batch_id_moonbeam,
         (SELECT max(created_at) FROM pool_metrics) AS created_at_moonbeam,
         (SELECT max(batch_id) FROM {{latest_yield_batch}}) AS batch_id_hydration,
         (SELECT max(created_at) FROM asset_yields) AS created_at_hydration,
         (SELECT max(batch_id) FROM {{latest_price_batch}}) AS batch_id_hydration_price,
         (SELECT max(created_at) FROM asset_prices) AS created_at_hydration_price
)
