WITH points AS (
  SELECT * FROM {{finite_yields}}
  WHERE asset_id IS NOT NULL
  QUALIFY row_id = max(row_id) OVER (PARTITION BY asset_id, batch_id)
)
SELECT p.asset_id, p.batch_id, p.created_at, count(w.total_apr) AS n_points, avg(w.total_apr) AS mean_apr,
       min(w.total_apr) AS min_apr, max(w.total_apr) AS max_apr,
       weighted_avg(w.total_apr, if(w.tvl_usd > 0, w.tvl_usd, NULL)) AS weighted_apr
FROM points p
JOIN points w ON w.asset_id = p.asset_id
  AND w.created_at > p.created_at - INTERVAL 24 HOURS AND w.created_at <= p.created_at
GROUP BY p.asset_id, p.batch_id, p.created_at
