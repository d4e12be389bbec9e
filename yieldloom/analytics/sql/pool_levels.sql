SELECT lower(pool_id) AS pool_id,
       ln(1 + coalesce(avg(volume_usd_24h) FILTER (isfinite(volume_usd_24h) AND volume_usd_24h >= 0), 0))
         AS volume_level,
       ln(1 + coalesce(avg(pools_apr) FILTER (isfinite(pools_apr) AND pools_apr >= 0), 0)) AS fee_level,
       ln(1 + coalesce(avg(farming_apr) FILTER (isfinite(farming_apr) AND farming_apr >= 0), 0)) AS farm_level
FROM pool_metrics
WHERE pool_id IS NOT NULL
GROUP BY lower(pool_id)
