WITH entities AS (
  SELECT *, timezone('UTC', created_at)::DATE AS day
  FROM (
    SELECT 'hydration' AS chain, asset_id AS entity, created_at, batch_id, row_id,
           total_apr AS rate, tvl_usd AS locked, volume_usd AS traded
    FROM {{finite_yields}}
    UNION ALL
    SELECT 'moonbeam', lower(pool_id), created_at, batch_id, row_id,
           if(isfinite(final_apr), final_apr, NULL), NULL, if(isfinite(volume_usd_24h), volume_usd_24h, NULL)
    FROM pool_metrics
    UNION ALL
    SELECT 'bifrost', lower(asset), created_at, batch_id, row_id, coalesce(apy, apy_base + apy_reward), tvl, NULL
    FROM site_metrics WHERE lower(asset) NOT IN ('tvl', 'addresses', 'revenue', 'bncprice')
  )
  WHERE entity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY chain, entity, day ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1
)
SELECT day, coalesce(entities.chain, 'all') AS chain, count(*) AS n_entities, sum(locked) AS tvl,
       sum(traded) AS volume, max(rate) AS max_apy, weighted_avg(rate, if(locked > 0, locked, NULL)) AS weighted_apy
FROM entities
GROUP BY day, ROLLUP (entities.chain)
